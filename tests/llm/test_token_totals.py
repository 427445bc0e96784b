from collections import defaultdict

import pyarrow as pa
import pytest

from martwright.llm.token_totals import TokenLedger
from martwright.llm.tokens import Vocabulary
from martwright.sources.files import Folder
from tests.llm.support import EDGE_CASE_ROWS, generate_text, table
from tests.llm.test_packing import FILES, load_reference_tokenizer
from tests.support import assert_same_rows, collect_rows

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "source": pa.string(),
    "lang": pa.string(),
}
INITIAL_ROWS = [
    (
        doc_id,
        generate_text(20, doc_id),
        f"source {doc_id % 3}",
        ("en", None)[doc_id % 2],
    )
    for doc_id in range(12)
]


@pytest.fixture(scope="module")
def vocabularies(spark):
    return [Vocabulary.load(spark, filename) for filename in FILES]


def expected_token_totals(rows, vocabularies):
    counts_by_group = defaultdict(list)
    for filename, vocabulary in zip(FILES, vocabularies, strict=True):
        tokenizer = load_reference_tokenizer(filename)
        for _, text, source, lang in rows:
            counts_by_group[source, lang, vocabulary.version].append(
                len(tokenizer.encode(text or "").ids)
            )
    return [
        (*group, len(counts), sum(counts)) for group, counts in counts_by_group.items()
    ]


def test_totals_match_full_recompute_after_upserts_and_deletes(
    spark, vocabularies, tmp_path
):
    ledger, corpus = TokenLedger(spark, str(tmp_path), vocabularies), []
    assert collect_rows(ledger.totals()) == []
    batches = [
        ([*INITIAL_ROWS, *((*row, None, "odd") for row in EDGE_CASE_ROWS)], []),
        (
            [
                (0, "shorter now", "source 0", "en"),
                (1, INITIAL_ROWS[1][1], "moved", "de"),
                (50, "new", "moved", "de"),
            ],
            [0, 404],
        ),
        ([], []),
        ([(9006, "once", None, "odd")], [2, 8, None, 9004]),
        ([(2, "back again", "source 1", "en")], [2]),
    ]
    for batch_index, (upserts, deletes) in enumerate(batches):
        deletes_df = table(
            spark, {"doc_id": pa.int64()}, [(doc_id,) for doc_id in deletes]
        )
        assert ledger.commit(
            f"batch {batch_index}", table(spark, COLUMNS, upserts), deletes_df
        )
        corpus = [
            row
            for row in corpus
            if row[0] not in [*deletes, *(upsert[0] for upsert in upserts)]
        ] + upserts
        assert_same_rows(
            collect_rows(ledger.totals()), expected_token_totals(corpus, vocabularies)
        )
    assert (
        ledger.entries().groupBy().sum("tokens").first()
        == ledger.totals().groupBy().sum("tokens").first()
    )


def test_commit_is_idempotent_across_replays_and_crashes(
    spark, vocabularies, tmp_path, monkeypatch
):
    def open_ledger():
        return TokenLedger(spark, str(tmp_path), vocabularies)

    def simulate_crash(*_):
        raise InterruptedError

    first_batch = table(spark, COLUMNS, INITIAL_ROWS)
    second_batch = table(spark, COLUMNS, INITIAL_ROWS[:5])
    assert open_ledger().commit("first", first_batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", simulate_crash)
        open_ledger().commit("second", deletes=second_batch)
    assert_same_rows(
        collect_rows(open_ledger().totals()),
        expected_token_totals(INITIAL_ROWS, vocabularies),
    )
    assert open_ledger().commit("second", deletes=second_batch)
    assert not open_ledger().commit("first", first_batch)
    assert_same_rows(
        collect_rows(open_ledger().totals()),
        expected_token_totals(INITIAL_ROWS[5:], vocabularies),
    )
