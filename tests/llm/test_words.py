"""Tests that word hashes map one-to-one to the words from a pure-Python tokenizer."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from trendlens.llm.batches import block_slices
from trendlens.llm.words import (
    ngram_hashes,
    tokenize_alphanumeric,
    tokenize_on_whitespace,
)

TEXTS_STRATEGY = st.lists(st.text("aaaaaAbé.\x00 \n\xa0", max_size=60), max_size=6)


def assert_hashes_match_words(hashed_words, expected):
    all_words = [word for words in expected for word in words]
    assert hashed_words.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(all_words, hashed_words.hashes.tolist()))
    assert len(pairs) == len(set(all_words)) == len(set(hashed_words.hashes.tolist()))


@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
@example(texts=["x" * 10**6 + " " + "x" * (10**6 - 1) + "y", "", "a a\x00"])
@example(
    texts=["11111111aaaaaaaabbbbbbbb 11111111bbbbbbbbaaaaaaaa aaaaaaaa11111111bbbbbbbb"]
)
def test_hashes_map_one_to_one_to_words(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    assert_hashes_match_words(
        tokenize_on_whitespace(column),
        [text.encode().lower().split() for text in texts],
    )
    expected = [re.findall("[a-z0-9\x80-\U0010ffff]+", text.lower()) for text in texts]
    assert_hashes_match_words(tokenize_alphanumeric(column), expected)


def test_ngram_hashes_depend_on_word_order():
    hashes = tokenize_on_whitespace(pa.array(["a b a b"])).hashes
    first, second, third = ngram_hashes(hashes, 2)
    assert first == third != second
    assert len(ngram_hashes(hashes, 5)) == 0


def test_blocks_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([0, 3, 3, 50, 0, 9, 1, 1])
    blocks = [sizes[row_slice].tolist() for row_slice in block_slices(sizes, 10)]
    assert sum(blocks, []) == sizes.tolist() and all(
        sum(block[:-1]) < 10 for block in blocks
    )
    assert list(block_slices(sizes[:0], 10)) == []
