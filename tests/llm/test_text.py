"""Tests for the vectorized tokenization and word hashing kernels against a regex-based reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.text import TokenizedTexts, hash_words, to_byte_buffer
from tests.llm.corpora import words

TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(["a", "aaaaaaaa", "é", " ", "\n", "\x00", "\x0b", "\x1f"])
    ).map("".join)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenization_and_hashing_respect_text_boundaries(texts):
    column = pa.array(["before", *texts], pa.string())[1:]
    expected = [words(text) for text in texts]
    flat_words = [word for text_words in expected for word in text_words]
    tokenized, (hashes, counts) = TokenizedTexts.of(column), hash_words(
        *to_byte_buffer(column)
    )
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == flat_words
    assert (
        list(tokenized.counts)
        == list(counts)
        == [len(text_words) for text_words in expected]
    )
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))
