import os
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from martwright.llm import tokens
from martwright.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    hilbert_keys,
    pack_sequences,
    build_training_segments,
)
from martwright.llm.tokens import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_rows

FILES = (TOKENIZER_FILE, "byte_bpe_50k.json")
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　.,!?'<≠́sdÉéßΣİ東😀1",
    "  ",
    " the",
    "re",
    "<|endoftext|>",
]


def load_reference_tokenizer(filename=TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def encode_texts(vocabulary, texts):
    offsets, ids = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", FILES)
def test_cached_fragment_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    vocabulary = Vocabulary.load(spark, name)
    tokenizer = load_reference_tokenizer(name)
    monkeypatch.setattr(tokens, "_REMEMBERED_FRAGMENTS", 50)

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(vocabulary, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_context_dependent_tokenizer_encodes_full_texts(spark, tmp_path):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert encode_texts(
        Vocabulary.load(spark, "prefixed.json", str(tmp_path)), ["a b"]
    ) == [tokenizer.encode("a b").ids]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_every_token_once_and_pads_only_last_sequence(spark, as_if_large):
    rows = [*enumerate(generate_text(i * 7, i) for i in range(60)), *EDGE_CASE_ROWS]
    tokenizer = load_reference_tokenizer()
    seq_length = 500
    segments_df = pack_sequences(
        make_documents(spark, rows), Vocabulary.load(spark, TOKENIZER_FILE), seq_length
    )
    unpacked, token_stream = [], []
    for segment in sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        if segment.start == 0:
            unpacked.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.start, segment.length) == (len(unpacked[-1][2]), len(ids))
        assert (segment.sequence_id, segment.offset) == divmod(
            len(token_stream), seq_length
        )
        assert 0 < len(ids) <= seq_length - segment.offset
        unpacked[-1][2].extend(ids)
        token_stream += ids
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert sorted(unpacked, key=repr) == sorted(
        ((doc_id, len(ids), ids) for doc_id, ids in expected), key=repr
    )
    sequences = b"".join(
        ids
        for _, ids in collect_rows(
            assemble_sequences(segments_df, seq_length, padding_id=7),
            "sequence_id",
            "ids",
        )
    )
    assert np.frombuffer(sequences, "<u4").tolist() == token_stream + [7] * (
        -len(token_stream) % seq_length
    )


def test_similar_documents_are_packed_together(spark):
    topics = [
        "cat dog horse cow sheep goat",
        "red green blue pink grey brown",
        "one two three four five six",
    ]
    texts = [
        " ".join(np.random.default_rng(n).choice(topics[n % 3].split(), 200))
        for n in range(90)
    ]
    segments = (
        build_training_segments(spark, make_documents(spark, texts))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sum(a.doc_id % 3 != b.doc_id % 3 for a, b in pairwise(segments)) <= 12
    first_doc_tokens = np.array(
        [*load_reference_tokenizer().encode(texts[segments[0].doc_id]).ids, 1], "<u4"
    )
    assert segments[0].ids_crc32 == zlib.crc32(first_doc_tokens.tobytes())


def test_empty_input_returns_no_segments(spark):
    assert collect_rows(build_training_segments(spark, make_documents(spark, []))) == []
