"""Array idioms for working on a batch of rows at once inside a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers one to one, with the shifts and multipliers of the SplitMix64 finalizer."""
    bits = numbers.astype(np.uint64)
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions `start, start + 1, ...` of each range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which no column changes."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, its place in its own run."""
    return concat_ranges(np.zeros(len(lengths), np.int64), lengths)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length in one flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """The elements of Arrow lists of numbers, none of which is null."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths = lists.value_lengths().to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """The UTF-8 bytes of Arrow strings, without a copy."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.lengths[rows]
        return type(self)(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def count(self, marked: np.ndarray) -> np.ndarray:
        """For each row, how many of its values are marked."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))

    def where(self, marked: np.ndarray) -> Self:
        """The same rows with only the marked values."""
        return type(self)(self.values[marked], lengths_to_offsets(self.count(marked)))

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)
