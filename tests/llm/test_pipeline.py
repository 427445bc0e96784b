import pyarrow as pa
import pytest

import corpus_pipeline
from martwright.llm.corpus import store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_labels,
    generate_text,
    table,
)
from tests.llm.test_toxicity import make_toxicity_sample
from tests.support import collect_rows

BENCHMARK_ITEM = generate_text(30, "benchmark item")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [make_toxicity_sample(i)[0] for i in range(300)]
    texts += [
        texts[1].replace("ba", "BA"),
        f"{texts[2]} more",
        f"{generate_text(50, 'host')} {BENCHMARK_ITEM}",
    ]
    make_documents(spark, [*texts, *EDGE_CASE_ROWS]).write.parquet(
        str(path / "documents.parquet")
    )
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(250)]
    )
    labels_df.withColumnRenamed("label", "toxic").write.parquet(
        str(path / "labels.parquet")
    )
    benchmark_df = table(
        spark, {"item_id": pa.int64(), "text": pa.string()}, [(0, BENCHMARK_ITEM)]
    )
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    removed_ids_by_stage = [list(range(0, 300, 5)), [1, 9001, 9006], [301], [302]]
    for (_, stage), doc_ids in zip(filter_stages, removed_ids_by_stage, strict=True):
        expected, filtered_df = collect_rows(docs), store(stage(spark, docs, folder))
        for doc_id in doc_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        assert (
            filtered_df.dtypes == docs.dtypes and collect_rows(filtered_df) == expected
        )
        docs = filtered_df
    assert collect_rows(
        pack(spark, docs, folder).where("start = 0"), "doc_id"
    ) == collect_rows(docs, "doc_id")


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
