"""The names and standard notices of common public licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


COMMON_NAMES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

OTHER_NAMES = (
    Template("agpl", "Affero General Public License", exact=True),
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("bsd", "BSD License", exact=True),
    Template("isc", "ISC License", exact=True),
    Template("cc", "Creative Commons", exact=True),
    Template("cc", "CC BY", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
)

# The opening sentences of the notices that these licenses ask their users to include.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
