"""Training data pipeline: filter out toxic, duplicate and contaminated documents, then pack the rest into sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last only
filter rows and preserve the input schema. See each stage's operator for its handling of nulls, empty and long texts,
ties and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.copies import drop_exact_duplicates
from martwright.llm.corpus import read_documents
from martwright.llm.decontamination import drop_contaminated, read_benchmark_items
from martwright.llm.jaccard import drop_near_duplicates
from martwright.llm.packing import build_training_segments
from martwright.llm.toxicity import fit_to_labels
from martwright.sources.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the toxicity labels in `sf_dir`."""
    return fit_to_labels(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token id segments and assign each a position in a 2048-token sequence."""
    return build_training_segments(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the shared checkpoint folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
