import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.similarity import Similarity
from tallyworks.llm.tasks import rebatch_by_group
from tallyworks.llm.words import Words
from tests.llm import plain

TEXTS = st.lists(st.none() | st.text("aaaaAb é\x00\n\x0b 📎", max_size=60), min_size=1)


@settings(max_examples=200)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.between_spaces(
        pc.ascii_lower(pa.array(["skipped", *texts], pa.string())[1:])
    )
    expected = [word for text in texts for word in plain.words(text)]
    hashes = words.hashes()
    assert words.strings().to_pylist() == expected
    assert hashes.lengths.tolist() == [len(plain.words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(hashes.values))
        == len(set(zip(expected, hashes.values)))
    )


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, n):
    shingles = Similarity(shingle_words=n).shingles(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        assert len(shingles[row]) == len(plain.shingles(text, n))
        assert len(set(shingles[0]) & set(shingles[row])) == len(
            plain.shingles(texts[0], n) & plain.shingles(text, n)
        )


def test_alphanumeric_words_ignore_unicode_case_and_punctuation():
    words = Words.alphanumeric(pa.array(["“ÉTÉ”—it's 4x!!"]))
    assert words.strings().to_pylist() == ["été", "it", "s", "4x"]


def test_rebatch_reassembles_groups_that_span_batches():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    )
    groups = [
        group.tolist()
        for rows, offsets in rebatch_by_group(batches, ["key"])
        for group in np.split(rows["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3], [4]]
