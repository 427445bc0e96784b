import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_items,
)
from martwright.llm.wand import BlockMaxIndex
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text, table
from tests.support import connect_duckdb, collect_rows

ITEM_COLUMNS = {"item_id": pa.int64(), "question": pa.string(), "answer": pa.string()}
ITEMS = [
    (
        item_id,
        generate_text(20, f"question {item_id}"),
        generate_text(8, f"answer {item_id}"),
    )
    for item_id in range(40)
]
ITEMS += [
    (40, generate_text(300, "long question"), "42"),
    (41, "Welche Straße führt zum großen Fluß", None),
]
ITEMS += [ITEMS[0], (42, None, None), (43, "ba", "")]


@pytest.mark.parametrize("threshold", [0.1, 0.35, 0.8])
@pytest.mark.parametrize("entries", [1, 16, 150])
def test_index_search_matches_brute_force_scoring(entries, threshold):
    rng = np.random.default_rng(entries)
    frequencies = 1 / np.arange(1, 121) ** 0.7
    impacts = (
        (rng.random((entries, 120)) < frequencies)
        * rng.random((entries, 120))
        / frequencies**0.5
    )
    impacts /= impacts.sum(axis=1, keepdims=True)
    queries = (
        (rng.random((300, 120)) < 2 * frequencies) | (rng.random((300, 1)) < 0.02)
    ) & impacts.any(axis=0)
    entry_ids, term_ids = np.nonzero(impacts)
    hits = BlockMaxIndex(
        term_ids, entry_ids, impacts[entry_ids, term_ids], threshold
    ).search(*np.nonzero(queries))
    scores = queries @ impacts.T
    assert hits and sorted(hit[:2] for hit in hits) == list(
        zip(*np.nonzero(scores >= threshold - 1e-6), strict=True)
    )
    assert [hit[2] for hit in hits] == pytest.approx([scores[hit[:2]] for hit in hits])


@pytest.mark.parametrize("shard_words", [1_000_000, 600])
def test_finds_leaks_at_any_offset_without_false_positives(spark, shard_words):
    def pad_passage(passage, offset=100):
        return f"{generate_text(offset, offset)} {passage} {generate_text(90, 'after')}"

    def get_item_text(item_id):
        return f"{ITEMS[item_id][1]} {ITEMS[item_id][2]}"

    edited_words = get_item_text(3).split()
    edited_words[9] = "slip"
    cases = [
        *((pad_passage(get_item_text(0), offset), [0]) for offset in range(0, 140, 7)),
        (pad_passage(get_item_text(1).upper().replace(" ", "!!\n")), [1]),
        (pad_passage(ITEMS[2][1]), [2]),
        (pad_passage(" ".join(edited_words)), [3]),
        (
            f"{get_item_text(4)} {generate_text(120_000, 'long')} {get_item_text(5)}",
            [4, 5],
        ),
        (pad_passage(f"Q: {ITEMS[40][1]} Answer: 42"), [40]),
        (pad_passage("WELCHE STRASSE FÜHRT ZUM GROSSEN FLUSS?"), [41]),
        (pad_passage(" ".join(sorted(get_item_text(6).split()))), []),
        (pad_passage(ITEMS[7][2]), []),
    ]
    docs_df = make_documents(spark, [*(text for text, _ in cases), *EDGE_CASE_ROWS])
    leaks = collect_rows(
        find_leaks(docs_df, table(spark, ITEM_COLUMNS, ITEMS), shard_words=shard_words)
    )
    assert [leak[:2] for leak in leaks] == [
        (doc_id, item_id)
        for doc_id, (_, item_ids) in enumerate(cases)
        for item_id in item_ids
    ]
    overlaps = {
        item_id: (question_overlap, answer_overlap)
        for _, item_id, _, question_overlap, answer_overlap in leaks
    }
    assert [overlaps[item_id] for item_id in (0, 2, 3, 40)] == [
        (1, 1),
        (1, 0),
        (0.95, 1),
        (1, 1),
    ]


def test_finds_short_question_without_its_long_answer(spark):
    word_counts = {100: (12, 40), 101: (10, 500), 102: (6, 58)}
    long_answer_items = [
        (
            item_id,
            generate_text(question_length, item_id),
            generate_text(answer_length, f"answer {item_id}"),
        )
        for item_id, (question_length, answer_length) in word_counts.items()
    ]
    answer_prefix = " ".join(long_answer_items[2][2].split()[:4])
    passages = [
        long_answer_items[0][1],
        long_answer_items[1][1],
        f"{long_answer_items[2][1]} {answer_prefix}",
        long_answer_items[2][1],
        " ".join(sorted(long_answer_items[0][1].split())),
    ]
    docs_df = make_documents(
        spark, [f"{'before ' * 60}{passage}{' after' * 90}" for passage in passages]
    )
    leaks_df = find_leaks(
        docs_df, table(spark, ITEM_COLUMNS, ITEMS + long_answer_items)
    )
    assert collect_rows(leaks_df) == [
        (0, 100, 1, 1, 0),
        (1, 101, 1, 1, 0),
        (2, 102, 1, 1, 4 / 58),
    ]


def test_finds_sufficient_question_overlap_without_rarest_words(spark):
    common_words = [f"common{i}" for i in range(12)]
    items = [
        (i, generate_text(10, i), " ".join(reversed(common_words)))
        for i in range(1, 30)
    ]
    items += [
        (
            0,
            " ".join([*common_words, "rare", "rarer", "rarest"]),
            generate_text(40, "answer"),
        )
    ]
    docs_df = make_documents(
        spark, [" ".join(common_words), " ".join(common_words[:11])]
    )
    ((doc_id, item_id, score, *overlaps),) = collect_rows(
        find_leaks(docs_df, table(spark, ITEM_COLUMNS, items))
    )
    assert (doc_id, item_id, overlaps) == (0, 0, [0.8, 0]) and 0 < score < 0.1


def test_drop_contaminated_keeps_clean_rows_and_handles_empty_inputs(spark):
    items_df = table(spark, ITEM_COLUMNS, ITEMS[:1])
    docs_df = make_documents(spark, [ITEMS[0][1], *EDGE_CASE_ROWS])
    assert collect_rows(drop_contaminated(docs_df, items_df)) == collect_rows(
        make_documents(spark, EDGE_CASE_ROWS)
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == docs_df.count()
    assert collect_rows(find_leaks(make_documents(spark, []), items_df)) == []


def test_splits_items_at_last_question_mark_or_before_last_sentence(spark):
    texts = ["Why? Who? Ann. Bob.", "One. Two.\nThree.", "Just this.", None]
    benchmark_df = table(
        spark, {"item_id": pa.int64(), "text": pa.string()}, list(enumerate(texts))
    )
    assert collect_rows(split_items(benchmark_df)) == [
        (0, "Why? Who?", " Ann. Bob."),
        (1, "One. Two.", "\nThree."),
        (2, "Just this.", ""),
        (3, "", ""),
    ]


def test_contamination_report_matches_duckdb_substring_search(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    reference_sql = """
        SELECT doc_id, EXISTS (FROM benchmark AS b WHERE contains(lower(d.text), lower(b.text)))
        FROM documents AS d ORDER BY doc_id
    """
    expected = connect_duckdb(data_dir).sql(reference_sql).fetchall()
    assert (
        collect_rows(contamination_report(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
