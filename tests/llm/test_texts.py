from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from afterward.llm.arrays import list_array
from afterward.llm.texts import rebatch_texts, split_words
from tests.llm.corpora import binary, lower_ascii, words_of

TEXTS = st.lists(st.text("aAbé \t\n\x00 ", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_are_one_to_one(texts):
    words = split_words(binary(["sliced away", *texts])[1:], lower=True)
    expected = [
        [word.encode() for word in words_of(lower_ascii(text))] for text in texts
    ]
    assert list_array(words.strings(), words.offsets).to_pylist() == expected
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 100))
def test_rebatch_preserves_texts_in_order_and_exceeds_limit_by_at_most_one_text(
    input_batches, max_bytes
):
    batches = [
        batch.to_pylist()
        for batch in rebatch_texts(
            map(binary, input_batches), max_bytes, min_row_bytes=4
        )
    ]
    assert [text.decode() for batch in batches for text in batch] == [
        text for batch in input_batches for text in batch
    ]
    assert all(
        sum(max(len(text), 4) for text in batch[:-1]) < max_bytes for batch in batches
    )
