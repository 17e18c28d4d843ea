"""A static range asymmetric numeral system (rANS) coder for blocks of token ids.

Token ``i`` of a block is assigned to lane ``i mod lanes``. The interleaved lanes have 64-bit states
and share one stream of 32-bit words, so NumPy can vectorize their updates. A checkpoint stores the
lane states and stream offset, so the following span can be decoded and verified independently.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_LANES = 512

_LOWEST_STATE = 2**31
_MIN_PRECISION_BITS = 20
_MIN_LANE_TOKENS = 256


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the original tokens."""


def checksum(token_ids: np.ndarray) -> int:
    """Compute the CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(token_ids, "<u4"))


@dataclass(frozen=True)
class Block:
    """Encoded tokens. Each checkpoint has keys ``token``, ``word``, ``states`` and ``crc32``."""

    n_tokens: int
    checkpoints: list[dict]
    words: bytes


class Coder:
    """Encodes and decodes blocks using fixed ``frequencies`` that sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Coder":
        """Build a coder from token counts, scaled so every observed id has a nonzero frequency."""
        counts = counts if counts.any() else np.ones(1, np.int64)
        observed = counts > 0
        total = 2 ** max(_MIN_PRECISION_BITS, int(observed.sum()).bit_length() + 4)
        frequencies = observed + (
            counts / counts.sum() * (total - observed.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    def encode(self, token_ids: np.ndarray, checkpoint_tokens: int) -> Block:
        """Encode ``token_ids`` in reverse, with a checkpoint about every ``checkpoint_tokens``."""
        lanes = min(MAX_LANES, 1 + len(token_ids) // _MIN_LANE_TOKENS)
        span_length = lanes * max(1, checkpoint_tokens // lanes)
        states = np.full(lanes, _LOWEST_STATE, "<u8")
        checkpoints, streams = [], []
        for token_offset in reversed(range(0, len(token_ids), span_length)):
            span_ids = token_ids[token_offset : token_offset + span_length]
            streams.append(self._encode_span(span_ids, states))
            checkpoints.append(
                {
                    "token": token_offset,
                    "states": states.tobytes(),
                    "crc32": checksum(span_ids),
                }
            )
        word_offset = 0
        for checkpoint, stream in zip(reversed(checkpoints), reversed(streams)):
            checkpoint["word"] = word_offset
            word_offset += len(stream)
        return Block(len(token_ids), checkpoints[::-1], b"".join(reversed(streams)))

    def decode(self, block: Block) -> np.ndarray:
        """Decode all token ids in a block."""
        spans = [
            self.decode_span(block, index) for index in range(len(block.checkpoints))
        ]
        return np.concatenate([np.empty(0, np.uint32), *spans])

    def decode_span(self, block: Block, index: int) -> np.ndarray:
        """Decode the token ids from one checkpoint to the next and verify their checksum."""
        checkpoint, *following = block.checkpoints[index : index + 2]
        end = following[0]["token"] if following else block.n_tokens
        states = np.frombuffer(checkpoint["states"], "<u8").copy()
        words = np.frombuffer(block.words, "<u4", len(block.words) // 4)[
            checkpoint["word"] :
        ]
        token_ids = np.empty(end - checkpoint["token"], np.uint32)
        for offset in range(0, len(token_ids), len(states)):
            states = states[: len(token_ids) - offset]
            slots = states & (2**self.bits - 1)
            decoded = token_ids[offset : offset + len(states)] = self._slot_ids.take(
                slots.view(np.int64)
            )
            remainders = slots - self.starts.take(decoded)
            states = self.frequencies.take(decoded) * (states >> self.bits) + remainders
            (underflow_lanes,) = (states < _LOWEST_STATE).nonzero()
            if len(underflow_lanes) > len(words):
                raise CorruptBlockError("The block ends before its last token.")
            states[underflow_lanes] = (
                states[underflow_lanes] << 32 | words[: len(underflow_lanes)]
            )
            words = words[len(underflow_lanes) :]
        if checksum(token_ids) != checkpoint["crc32"]:
            raise CorruptBlockError(f"The checksum of span {index} does not match.")
        return token_ids

    def _encode_span(self, token_ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ``token_ids`` into ``states`` in place. Return emitted words in decoding order."""
        frequencies = self.frequencies[token_ids]
        starts = self.starts[token_ids]
        if not frequencies.all():
            raise ValueError("A token id has no frequency in the table.")
        limits = frequencies << (63 - self.bits)
        words = []
        for offset in reversed(range(0, len(token_ids), len(states))):
            batch = slice(offset, offset + len(states))
            active_states = states[: len(token_ids) - offset]
            (overflow_lanes,) = (active_states >= limits[batch]).nonzero()
            words.append(active_states[overflow_lanes])
            active_states[overflow_lanes] = words[-1] >> 32
            quotients, remainders = np.divmod(active_states, frequencies[batch])
            np.add(
                quotients << self.bits, remainders + starts[batch], out=active_states
            )
        return np.concatenate(words[::-1]).astype("<u4")

    @cached_property
    def _slot_ids(self) -> np.ndarray:
        token_ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(token_ids, self.frequencies.view(np.int64))
