import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.corpus import iter_chunk_slices
from martwright.llm.words import (
    Lexicon,
    TokenizedTexts,
    lexical_alphabet,
    spaced_alphabet,
)


@settings(deadline=None)
@given(
    st.lists(st.text("aAbéÉ😀 \t\n\xa0", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    def get_shingles(text):
        words = text.encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    offsets, hashes = TokenizedTexts(texts, spaced_alphabet()).shingle_sets(width)
    hash_sets = [
        set(text_hashes.tolist()) for text_hashes in np.split(hashes, offsets[1:-1])
    ]
    assert np.diff(offsets).tolist() == [len(get_shingles(text)) for text in texts]
    assert [len(hash_sets[0] & other) for other in hash_sets] == [
        len(get_shingles(texts[0]) & get_shingles(text)) for text in texts
    ]


def test_lexical_tokenization_ignores_case_and_punctuation_and_splits_unspaced_scripts():
    text = "Été—ÉTÉ, x2 東京!"
    words = TokenizedTexts([text], lexical_alphabet())
    assert [
        text[start:end] for start, end in zip(words.starts, words.ends, strict=True)
    ] == "Été ÉTÉ x2 東 京".split()
    assert len(set(words.hashes().tolist())) == 4


def test_prefix_hash_matches_hash_of_identical_word():
    words = TokenizedTexts(["rain rainbow train"], lexical_alphabet())
    assert (words.hashes(4) == words.hashes()[0]).tolist() == [True, True, False]


def test_lexicon_finds_only_known_hashes():
    query_hashes = np.array([7, 5, 5 + 2**20, -3, 2**40], np.int64)
    assert [
        indices.tolist()
        for indices in Lexicon(np.array([-3, 5], np.int64)).find(query_hashes)
    ] == [[1, 3], [1, 0]]
    assert [
        indices.tolist()
        for indices in Lexicon(np.array([], np.int64)).find(query_hashes)
    ] == [[], []]


def test_chunks_cover_every_text_once_regardless_of_length():
    texts = pa.array(re.split(" ", "a  bbbbbbbbbbbbbbbbbbbb c d eeeee f"))
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 6)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()
