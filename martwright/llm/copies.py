"""Skew-resistant exact deduplication, for corpora where a single text may account for many of the rows.

Duplicates are merged in three stages. Each stage compares full texts; digests are only used as shuffle keys.

1. Deduplicate within each Arrow batch, so a batch emits each distinct text only once.
2. Merge the batch winners by digest and salt, which spreads a frequent text across many tasks.
3. Merge the salt winners by digest. Only texts whose digest occurs under multiple salts are shuffled a second time.
"""

import hashlib
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    map_batches,
    map_texts,
    read_documents,
    store,
    sanitize_text,
)
from martwright.operators.joins import having_keys, lacking_keys, skew_join


def _sha256(contents: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(content).hexdigest()
            for content in contents.cast(pa.binary()).to_pylist()
        ]
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
    table = pa.table(
        {"content": pc.ascii_lower(batch["text"]), "doc_id": batch["doc_id"]}
    )
    for groups in (
        table.group_by("content", use_threads=False)
        .aggregate([("doc_id", "list")])
        .to_batches()
    ):
        yield groups["content"], _sha256(groups["content"]), groups["doc_id_list"]


def _shuffle_keys(
    doc_id: Column | str, num_salts: int, digest_bits: int
) -> dict[str, Column]:
    digest = F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - digest_bits)
    return {"digest": digest, "salt": F.pmod(F.xxhash64(doc_id), F.lit(num_salts))}


def _find_multi_salt_digests(
    docs: DataFrame, num_salts: int, digest_bits: int
) -> DataFrame:
    """Return the (digest, salt) pairs for digests that occur under multiple salts, without shuffling any text."""
    digests = map_texts(
        docs, lambda texts: [_sha256(pc.ascii_lower(texts))], "text_sha256 string"
    )
    keyed = digests.withColumns(_shuffle_keys("doc_id", num_salts, digest_bits))
    keys = keyed.select("digest", "salt").distinct()
    return keys.withColumn(
        "is_split", F.count("*").over(Window.partitionBy("digest")) > 1
    ).where("is_split")


def _merge_within_salts(
    batch_winners: DataFrame, multi_salt_digests: DataFrame
) -> DataFrame:
    """Add the per-salt winner to each batch winner. Only rows needed for the cross-salt merge retain their text."""
    text_window = Window.partitionBy("digest", "salt", "content").orderBy(
        F.desc("winner")
    )
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = batch_winners.join(
        multi_salt_digests.hint("shuffle_hash"), ["digest", "salt"], "left"
    ).withColumns(
        {
            "leads": F.row_number().over(text_window) == 1,
            "salt_winner": F.max("winner").over(unbounded_window),
            "salt_size": F.sum("batch_size").over(unbounded_window),
        }
    )
    # This rank replaces the text as a join key downstream and disambiguates digest collisions.
    variant = F.dense_rank().over(
        Window.partitionBy("digest", "salt").orderBy("content")
    )
    ranked = merged.withColumn("variant", variant)
    return ranked.withColumn(
        "content", F.when(F.col("leads") & F.col("is_split"), F.col("content"))
    )


def _merge_across_salts(salted: DataFrame) -> DataFrame:
    text_window = Window.partitionBy("digest", "content")
    return salted.where(F.col("content").isNotNull()).select(
        "digest",
        "salt",
        "variant",
        F.max("salt_winner").over(text_window).alias("overall_winner"),
        F.sum("salt_size").over(text_window).alias("overall_size"),
    )


def mark_exact_duplicates(
    docs: DataFrame, num_salts: int = 256, digest_bits: int = 64
) -> DataFrame:
    """Flag exact duplicates, returning doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Texts of any length are compared after lowercasing A-Z, with null treated as empty. The row with the largest id
    is kept, null ids rank lowest, and exactly one of any identical rows is marked `kept`. Empty input gives empty
    output. Neither `num_salts` nor `digest_bits` affects the result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    batch_groups = map_batches(
        docs,
        _deduplicate_batch,
        "content string, text_sha256 string, members array<bigint>",
    )
    batch_winners = batch_groups.withColumns(
        {"winner": F.array_max("members"), "batch_size": F.size("members")}
    )
    keyed = batch_winners.withColumns(_shuffle_keys("winner", num_salts, digest_bits))
    salted = store(
        _merge_within_salts(
            keyed, _find_multi_salt_digests(docs, num_salts, digest_bits)
        )
    )

    merged = skew_join(
        salted.drop("content"),
        _merge_across_salts(salted),
        ["digest", "salt", "variant"],
        "left",
    )
    members = merged.select(
        "*", F.posexplode(F.sort_array("members", asc=False)).alias("place", "doc_id")
    )
    keep_id = F.coalesce("overall_winner", "salt_winner")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("overall_size", "salt_size").alias("group_size"),
        (
            F.col("leads") & (F.col("place") == 0) & keep_id.eqNullSafe(F.col("doc_id"))
        ).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, num_salts: int = 256) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, preserving all input columns."""
    marked = store(
        mark_exact_duplicates(docs, num_salts).select("doc_id", "kept", "text_sha256")
    )
    dropped_ids = marked.where(~F.col("kept")).select("doc_id")
    # The same id can appear on both kept and dropped rows. Disambiguate those rows by their text hash.
    ambiguous_keys = store(having_keys(marked.where("kept").drop("kept"), dropped_ids))
    content = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    ambiguous_docs = having_keys(docs, ambiguous_keys.select("doc_id"))
    hashed = ambiguous_docs.select(
        "doc_id", F.sha2(content, 256).alias("text_sha256"), F.struct("*").alias("row")
    )
    retained = (
        having_keys(hashed, ambiguous_keys)
        .dropDuplicates(ambiguous_keys.columns)
        .select("row.*")
    )
    return lacking_keys(docs, dropped_ids).union(retained)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id to keep and the size of the exact-duplicate group for every document."""
    return mark_exact_duplicates(read_documents(spark, data_dir))
