"""Builders for small test corpora. All texts, names, addresses and credentials in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wu".split()

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = (
    "row rank kind value count size digest salt content score label component text_id position ids tokens number names "
    "place site page col _text n_replaced keep_id"
).split()


def generate_text(num_words, seed):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def table(spark, schema, rows):
    """Create a DataFrame from tuples, with up to three partitions and extra columns from `CLASHING_NAMES`."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
    )
    extra_columns = {
        name: F.lit("unrelated") for name in CLASHING_NAMES if name not in schema
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def make_documents(spark, texts):
    """Create a documents DataFrame from texts, with IDs starting at 0, or from (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    metadata = {
        "lang": F.when(F.col("doc_id") % 2 == 0, "en"),
        "source": F.lit("web"),
        "n_chars": F.length("text"),
    }
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows).withColumns(
        metadata
    )


def make_labels(spark, pairs):
    return table(spark, {"doc_id": pa.int64(), "label": pa.int32()}, pairs)


# Null, empty and blank texts, a very long text, a very long word, duplicate rows, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (9004, generate_text(120_000, "long")),
    (9005, "x" * 300_000),
    (9006, "twice the very same row"),
    (9006, "twice the very same row"),
    (9007, "one id with this text"),
    (9007, "one id with another text"),
    (None, "a row without an id 😀"),
]
