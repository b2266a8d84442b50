"""Word shingling and MinHash sketches of the resulting shingle sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from edgewright.llm import hashing
from edgewright.llm.documents import key_field_ddl
from edgewright.llm.expressions import ASCII_WHITESPACE

# Number of MinHash values (tokens) per sketch, and the size of each in bytes.
SKETCH_TOKENS = 128
TOKEN_BYTES = 2

_LETTERS = hashing.build_translation_table(ASCII_WHITESPACE)
_MULTIPLIERS = (
    hashing.mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)


def hash_shingles(texts: pa.Array, width: int) -> hashing.RaggedArray:
    """Hash each shingle of `width` lowercased words. Shorter or empty texts yield one shingle."""
    words = hashing.Words.of(pc.utf8_lower(texts), _LETTERS).hashes()
    pad_lengths = np.maximum(width - np.diff(words.bounds), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
    bounds = words.bounds + hashing.lengths_to_offsets(pad_lengths)
    return hashing.hash_windows(hashing.RaggedArray(padded, bounds), width)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    values, bounds = hash_shingles(texts, width)
    sorted_hashes = map(np.sort, np.split(values.view(np.int64), bounds[1:-1]))
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_hashes
    ]


def sketch_texts(texts: DataFrame, width: int) -> DataFrame:
    """Map (`key`, `text`) rows to `key`, `n_shingles`, `fingerprint` and a MinHash `sketch`.

    Texts with the same multiset of shingles have the same 128-bit fingerprint. Token `i` of a
    sketch identifies the minimum shingle under the i-th random permutation, so the probability
    that two sketches agree on it equals the Jaccard similarity of their shingle sets.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in hashing.chunk_text_batches(batches):
            shingles, bounds = hash_shingles(chunk["text"], width)
            starts, hashes32 = bounds[:-1], shingles.astype(np.uint32)
            sums = [
                np.add.reduceat(values, starts)
                for values in (shingles, hashing.mix64(shingles))
            ]
            minhashes = [
                np.minimum.reduceat(hashes32 * factor, starts)
                for factor in _MULTIPLIERS
            ]
            tokens = np.stack(minhashes, axis=1).astype(f"<u{TOKEN_BYTES}")
            columns = [
                np.diff(bounds),
                _as_binary(np.stack(sums, axis=1)),
                _as_binary(tokens),
            ]
            names = ["key", "n_shingles", "fingerprint", "sketch"]
            yield pa.record_batch([chunk["key"], *columns], names=names)

    schema = (
        f"{key_field_ddl(texts)}, n_shingles bigint, fingerprint binary, sketch binary"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def token_matrix(sketches: pa.Array) -> np.ndarray:
    """Decode binary sketches into a token matrix with one row per sketch."""
    tokens = np.frombuffer(b"".join(sketches.to_pylist()), f"<u{TOKEN_BYTES}")
    return tokens.reshape(-1, SKETCH_TOKENS)
