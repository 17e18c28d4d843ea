"""Errors that callers are expected to handle."""


class UnknownDatasetError(ValueError):
    """The requested dataset is unknown to the service."""


class NotBuiltError(LookupError):
    """A dataset has no stored vectors or no stored model."""


class IncompatibleIndexError(ValueError):
    """An index is incompatible with the request, e.g. it was built with a different analyzer."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified a stored table before this write could commit."""


class NotConvergedError(RuntimeError):
    """An iterative algorithm reached its iteration limit without converging."""
