import hashlib
from collections import defaultdict

import pytest

from martwright.crosscheck import build_duckdb_sql
from martwright.llm.copies import (
    drop_exact_duplicates,
    exact_copies,
    mark_exact_duplicates,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import assert_same_rows, connect_duckdb, collect_rows

TEXTS = ["Hot", "hOT", "hot"] * 40 + [
    "É",
    "é",
    "hot ",
    *(f"text {i % 30}" for i in range(50)),
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS, (None, "HOT"), (9007, "hot"), (9008, "hot")]


def brute_force_duplicates(rows):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    for content, ids in ids_by_content.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content
            ).hexdigest()


@pytest.mark.parametrize(("salts", "digest_bits"), [(256, 64), (3, 1)])
def test_groups_by_full_text_despite_hash_collisions(
    spark, as_if_large, salts, digest_bits
):
    assert_same_rows(
        collect_rows(
            mark_exact_duplicates(make_documents(spark, ROWS), salts, digest_bits)
        ),
        list(brute_force_duplicates(ROWS)),
    )


def test_drop_exact_duplicates_keeps_expected_rows_and_preserves_schema(spark):
    docs_df = make_documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, doc_id, 1, True, digest)
        for doc_id, _, _, is_kept, digest in brute_force_duplicates(ROWS)
        if is_kept
    ]
    assert_same_rows(
        list(brute_force_duplicates(collect_rows(deduplicated_df, "doc_id", "text"))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(mark_exact_duplicates(make_documents(spark, [])))
        == collect_rows(drop_exact_duplicates(make_documents(spark, [])))
        == []
    )


def test_exact_copies_matches_duckdb(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(
        collect_rows(exact_copies(spark, data_dir)),
        connect_duckdb(data_dir).sql(build_duckdb_sql("exact_copies")).fetchall(),
    )
