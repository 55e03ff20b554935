import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegap.llm.batches import slice_batches, split_words, rebatch_by_group
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text(" \t\n\v\f\r\x00\x1c\x85\u00a0aZÉ😀", max_size=12), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(0, 3))
def test_splits_words_on_ascii_whitespace_only(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    actual = list(
        zip(words.rows.tolist(), words.distinct.take(words.codes).to_pylist())
    )
    assert actual == [
        (row_index, word)
        for row_index, text in enumerate(texts[offset:])
        for word in words_of(text)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_slice_batches_does_not_split_texts(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [chunk["text"].to_pylist() for chunk in slice_batches([batch], max_bytes)]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) <= max_bytes for chunk in chunks)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 25), max_size=6)
)
def test_rebatch_preserves_groups_across_batch_boundaries(keys, split_indices):
    batches = [
        pa.record_batch({"key": chunk})
        for chunk in np.split(np.sort(np.array(keys, int)), sorted(split_indices))
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatch_by_group(batches, "key")
        for start, end in zip(bounds, bounds[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
