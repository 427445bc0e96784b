import hashlib
import random
from itertools import combinations

import pytest

from martwright.crosscheck import build_duckdb_sql
from martwright.llm.jaccard import (
    JaccardJoin,
    SimilarityConfig,
    drop_near_duplicates,
    near_copy_components,
)
from martwright.operators.joins import BROADCAST_KEYS_CONF
from martwright.session import overridden
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_same_rows, connect_duckdb, collect_rows


def apply_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice("xyz")
    return " ".join(words)


def make_numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


TEXTS = [
    *(
        apply_edits(generate_text(90, group), i % 4, i)
        for group in range(3)
        for i in range(25)
    ),
    # A transitive chain of near-duplicates whose first and last texts do not overlap.
    *(make_numbered_words(1000 + 5 * step, 60) for step in range(20)),
    # Texts dominated by a shared passage.
    *(f"{generate_text(70, 'passage')} {generate_text(i, i)}" for i in range(40)),
    # Pairs with a Jaccard similarity of exactly 0.8 and just below 0.8.
    *(
        make_numbered_words(0, 12),
        make_numbered_words(0, 14),
        make_numbered_words(200, 83),
        make_numbered_words(200, 104),
    ),
    *(
        "Two words",
        "two\tWORDS\n",
        "two words more",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "la " * 30,
        "la " * 5,
        "la " * 4,
    ),
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS]


def brute_force_jaccard(rows, width=5, threshold_percent=80):
    """Return the shingle sets, the matching pairs with their similarity, and each document's connected component."""
    texts = dict(
        sorted(rows, key=lambda row: hashlib.sha256((row[1] or "").encode()).digest())
    )
    shingles = {}
    for doc_id in sorted(texts.keys() - {None}):
        words = (texts[doc_id] or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    pairs, components = {}, {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            union_size := len(shingles[left]) + len(shingles[right]) - overlap
        ):
            pairs[left, right] = overlap / union_size
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return shingles, pairs, components


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(width=2, percent=50, random_orders=3)],
    ids=str,
)
def test_pairs_and_components_match_brute_force(spark, similarity):
    shingles, pairs, components = brute_force_jaccard(
        ROWS, similarity.width, similarity.percent
    )
    with overridden(spark, {BROADCAST_KEYS_CONF: "0"} if similarity.width == 2 else {}):
        join = JaccardJoin(make_documents(spark, ROWS), similarity)
        assert collect_rows(join.components()) == [
            (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
        ]
        text_id_by_doc = dict(collect_rows(join.members(), "doc_id", "text_id"))
        text_pairs = {
            (*sorted((text_id_by_doc[a], text_id_by_doc[b])), score)
            for (a, b), score in pairs.items()
        }
        assert collect_rows(join.pairs()) == sorted(
            pair for pair in text_pairs if pair[0] != pair[1]
        )


def test_large_near_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_links = JaccardJoin._links

    def spy_links(join, candidates):
        candidate_counts.append(candidates.count())
        return original_links(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    docs = make_documents(
        spark,
        [
            *(f"{generate_text(100, 'base')} own{i}" for i in range(1000)),
            (None, "no id"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (0,)]
    assert sum(candidate_counts) < 1500


def test_empty_input_returns_empty_results(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert collect_rows(join.components()) == collect_rows(join.pairs()) == []


def test_query_matches_duckdb_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = (
        connect_duckdb(data_dir)
        .sql(build_duckdb_sql("near_copy_components"))
        .fetchall()
    )
    assert_same_rows(collect_rows(near_copy_components(spark, data_dir)), expected)
