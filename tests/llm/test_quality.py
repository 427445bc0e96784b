from pyspark.sql import functions as F

from martwright.llm.quality import (
    CoTrainingConfig,
    QualityModel,
    describe,
    quality_scores,
    score_quality,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_labels, generate_text
from tests.support import collect_rows


def text_of(number):
    """Generate high-quality text for even numbers and low-quality text for odd ones.

    Low-quality texts are uppercase with exclamation marks. Above 300, half of them repeat a phrase instead.
    """
    clean_text = generate_text(80, number)
    if number % 2 == 0:
        return clean_text
    return (
        " ".join(clean_text.split()[:8] * 10)
        if number > 300 and number % 4 == 1
        else clean_text.upper().replace(" ", "!! ")
    )


def test_content_view_learns_unlabeled_low_quality_pattern_from_metadata_view(spark):
    docs = make_documents(spark, [text_of(doc_id) for doc_id in range(900)])
    # Documents with doc_id >= 800 come from a source with no labeled examples.
    source = (
        F.when(F.col("doc_id") >= 800, "new")
        .when(F.col("doc_id") % 2 == 0, "library")
        .otherwise("farm")
    )
    features_df = describe(
        docs.withColumns({"source": source, "lang": F.lit("en"), "n_chars": F.lit(500)})
    )
    labels_df = make_labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)])

    def count_misclassified(model):
        return (
            model.score(features_df)
            .where("doc_id >= 800 AND (content_score >= 0.5) != (doc_id % 2 = 0)")
            .count()
        )

    baseline_model = QualityModel.fit(
        features_df, labels_df, CoTrainingConfig(rounds=0)
    )
    cotrained_model = QualityModel.fit(
        features_df, labels_df, CoTrainingConfig(rounds=2, handed_over=100)
    )
    assert (
        min(cotrained_model.received.values())
        > 0
        == max(baseline_model.received.values())
    )
    assert (
        count_misclassified(cotrained_model) == 0 < count_misclassified(baseline_model)
    )


def test_edge_case_rows_get_valid_probabilities(spark):
    docs = make_documents(spark, [*map(text_of, range(40)), *EDGE_CASE_ROWS])
    docs = docs.withColumn("url", F.when(F.col("doc_id") > 5, "//a/b"))
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(40)),
        (9001, 0),
        (9002, None),
        (9006, 1),
        (None, 1),
    ]
    scored_rows = collect_rows(
        score_quality(docs, make_labels(spark, labels), CoTrainingConfig(rounds=1))
    )
    assert len(scored_rows) == 40 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, *scores in scored_rows for score in scores
    )
    assert [row[3] >= 0.5 for row in scored_rows[1:41]] == [True, False] * 20


def test_empty_labels_give_neutral_scores_and_empty_corpus_gives_no_rows(spark):
    assert collect_rows(
        score_quality(make_documents(spark, ["text"]), make_labels(spark, []))
    ) == [(0, 0.5, 0.5, 0.5)]
    assert (
        collect_rows(
            score_quality(make_documents(spark, []), make_labels(spark, [(0, 1)]))
        )
        == []
    )


def test_held_out_accuracy_exceeds_threshold(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored_df = quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert (
        scored_df.where("held_out")
        .agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int")))
        .first()[0]
        > 0.97
    )
