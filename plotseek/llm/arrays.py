"""NumPy helpers that tasks use to handle many texts at once."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths, its run and its place in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - lengths_to_offsets(counts)[runs]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of consecutive rows that are equal in all ``columns``."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def read_bytes(data: bytes, places: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Up to eight bytes from each place, as one number. ``data`` must end in eight spare bytes."""
    overlapping = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return overlapping[places] & _LOW_BYTES[np.minimum(counts, 8)]


class Words:
    """The runs of bytes other than ASCII white space in some texts, numbered across the texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``bounds[t]`` up to
    ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        inside = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def texts_of(self, numbers: np.ndarray) -> np.ndarray:
        """The text that each of these words stands in."""
        return self.bounds.searchsorted(numbers, "right") - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix(read_bytes(self.data, self.starts, lengths)) + lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        runs, places = expand_runs((lengths[long_words] - 1) // 8)
        words = long_words[runs]
        offsets = 8 * (places + 1)
        pieces = read_bytes(
            self.data, self.starts[words] + offsets, lengths[words] - offsets
        )
        np.add.at(hashes, words, mix(mix(pieces) + offsets.astype(np.uint64)))
        return mix(hashes)

    def sequence_hashes(
        self, firsts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """A 64-bit hash of each sequence of ``lengths`` words from ``firsts``, in constant time."""
        sums, inverse_powers = self._polynomial
        return mix((sums[firsts + lengths] - sums[firsts]) * inverse_powers[firsts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.starts)
        sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(count, _BASE, np.uint64).cumprod(), out=sums[1:]
        )
        return sums, np.full(count, _INVERSE_BASE, np.uint64).cumprod()
