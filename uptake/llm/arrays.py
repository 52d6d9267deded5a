"""Array helpers for the code that runs inside tasks: words, hashes and ranges of a batch."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this size, so that their arrays stay in the CPU's cache.
GROUP_BYTES = 2**17

# Odd multipliers with well-spread bits: 2^64 over the golden ratio, and one of SplitMix64's.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)
LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# Byte tables that lower-case A to Z and turn whatever separates words into a space.
_LOWERCASE_BYTES = [bytes([byte]).lower() for byte in range(256)]
SPLIT_AT_WHITE_SPACE = b"".join(
    b" " if byte.isspace() else byte for byte in _LOWERCASE_BYTES
)
SPLIT_AT_PUNCTUATION = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _LOWERCASE_BYTES
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of several texts, which stand in `data` with one space before each text.

    Text i begins at byte `origins[i]` and has the words `offsets[i]` up to `offsets[i + 1]`.
    """

    data: bytes
    origins: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lanes = sliding_uint64_view(self.data)
        sizes = self.ends - self.starts
        hashes = lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes += sizes.view(np.uint64) * GOLDEN
        if (long := np.flatnonzero(sizes > 8)).size:
            further = (sizes[long] - 1) >> 3
            owner, lane = expand_ranges(np.ones_like(further), further)
            word, skipped = long[owner], 8 * lane
            rest = lanes[self.starts[word] + skipped]
            rest &= _LOW_BYTE_MASKS[np.minimum(sizes[word] - skipped, 8)]
            rest = mix64(rest + lane.view(np.uint64) * GOLDEN)
            hashes[long] += np.add.reduceat(rest, sizes_to_offsets(further)[:-1])
        return mix64(hashes)

    def spelled(self, first: int, end: int) -> list[bytes]:
        """The words from `first` up to `end`."""
        return [
            self.data[a:b] for a, b in zip(self.starts[first:end], self.ends[first:end])
        ]


def split_words(texts: Sequence[bytes], table: bytes) -> Words:
    """Find the words of texts, with one of the SPLIT_AT tables."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    return Words(data, origins, np.searchsorted(starts, origins), starts, ends)


def iter_text_groups(
    column: pa.Array, limit: int = GROUP_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """A column of bytes without nulls as small groups of whole texts, each with its rows."""
    texts, first, size = column.to_pylist(), 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= limit or end == len(texts):
            yield slice(first, end), texts[first:end]
            first, size = end, 0


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view with the eight bytes that start at each position, as one number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values * GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed *= SPREAD
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every number in the given ranges: the index of its range, and the number."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return (
        owners,
        np.arange(len(owners)) + (starts - sizes_to_offsets(sizes)[:-1])[owners],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    again = ~changes(values[order])
    repeated = np.zeros(len(values), bool)
    repeated[order[again | np.roll(again, -1)]] = True
    return repeated


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as the fewest ranges, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def remove_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """What is left of a text without some ordered, disjoint ranges."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def sliding_minima(ranks: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of consecutive windows with the same least rank: their first windows and ranks."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step
    firsts = np.flatnonzero(changes(ranks))
    return firsts, ranks[firsts]
