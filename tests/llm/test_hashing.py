import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewright.llm import hashing

LETTERS = hashing.build_translation_table(" ,", {"A": "a"})
TEXTS = st.lists(st.none() | st.text("aAbé\x00 ,\n\U0001f9ec", max_size=40), min_size=1)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, window_size):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    hashes, offsets = hashing.hash_windows(
        hashing.Words.of(sliced, LETTERS).hashes(), window_size
    )
    tokenized = [
        re.findall("[^ ,\n]+", (text or "").replace("A", "a")) for text in texts
    ]
    windows = [
        list(zip(*[tokens[shift:] for shift in range(window_size)]))
        for tokens in tokenized
    ]
    assert list(np.diff(offsets)) == list(map(len, windows))
    all_windows = [window for text_windows in windows for window in text_windows]
    assert (
        len(set(all_windows)) == len(set(hashes)) == len(set(zip(all_windows, hashes)))
    )


def test_chunking_does_not_split_drop_or_duplicate_rows():
    texts = ["a" * hashing.CHUNK_BYTES * 2, None, "", *["b" * 50_000] * 20]
    chunks = list(
        hashing.chunk_text_batches([pa.record_batch([texts], names=["text"])])
    )
    assert len(chunks) > 3
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
