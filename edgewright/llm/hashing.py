"""Words of a batch of texts as 64-bit hashes, for tasks. No Python loop runs over words."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at once, which keeps their arrays in the processor's cache.
CHUNK_BYTES = 1 << 18

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One run of values per text: text `i` owns `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows whose sizes add up to about `limit`."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1))
    for start, end in pairwise([*cuts, len(batch)]):
        yield batch.slice(start, end - start)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches to about PIECE_BYTES of their `text` column. No text is split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_batch_by_size(batch, sizes, CHUNK_BYTES)


def build_translation_table(
    separators: str, replacements: Mapping[str, str] | None = None
) -> bytes:
    """For `Words.of`: the ASCII characters that end a word, and those to be read as others."""
    mapping = {**(replacements or {}), **dict.fromkeys(separators + "\n", " ")}
    return bytes.maketrans(
        "".join(mapping).encode(), "".join(mapping.values()).encode()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Where words lie in `data`. Text `i` owns those from `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, letters: bytes) -> "Words":
        """The words of texts under an `alphabet`. A null text has none."""
        ended = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        text_bounds = lengths_to_offsets(pc.binary_length(ended).to_numpy())
        data = (
            ended.buffers()[2][: text_bounds[-1]].to_pybytes().translate(letters)
            + b" " * 8
        )
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
        )
        starts, ends = edges[::2], edges[1::2]
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def stems(self, n_bytes: int) -> "Words":
        """The first `n_bytes` of each word that has so many."""
        chosen = np.flatnonzero(self.ends - self.starts >= n_bytes)
        starts = self.starts[chosen]
        return Words(
            self.data, starts, starts + n_bytes, np.searchsorted(chosen, self.bounds)
        )

    def hashes(self) -> RaggedArray:
        """A hash per word: the sum of its cells of eight bytes, each mixed with its place."""
        cell_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        cell_bounds = lengths_to_offsets((self.ends - self.starts + 7) >> 3)
        word = offsets_to_row_indices(cell_bounds)
        places = (self.starts - 8 * cell_bounds[:-1])[word] + 8 * np.arange(
            cell_bounds[-1]
        )
        left = self.ends[word] - places
        cells = cell_at[places] & _PREFIX_MASKS[np.minimum(left, 8)]
        mixed = mix64(cells + left.view(np.uint64) * _HASH_MULTIPLIER)
        return RaggedArray(np.add.reduceat(mixed, cell_bounds[:-1]), self.bounds)


def hash_windows(words: RaggedArray, width: int) -> RaggedArray:
    """A rolling hash of every `width` consecutive words. A shorter text has no window."""
    bounds = lengths_to_offsets(np.maximum(np.diff(words.bounds) - width + 1, 0))
    count = max(len(words.values) - width + 1, 0)
    rolled = np.full(count, width, np.uint64)
    for shift in range(width):
        rolled *= _HASH_MULTIPLIER
        rolled += words.values[shift : shift + count]
    starts = np.repeat((words.bounds - bounds)[:-1], np.diff(bounds)) + np.arange(
        bounds[-1]
    )
    return RaggedArray(mix64(rolled[starts]), bounds)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Runs as an Arrow column of lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
