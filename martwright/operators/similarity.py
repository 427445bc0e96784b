"""Edit distance similarity joins that avoid comparing all pairs.

If a text is split into k + 1 segments, k edits leave at least one intact at nearly the same position (Li et al.,
2011, "Pass-Join"), so only texts that share such a segment are compared. When many do, as with a common first name,
the segment is removed and the remainder, where those texts differ, is split again. Neither step loses any matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import skew_join, union_all
from martwright.sources.scratch import materialize

# A bucket is split again if it would need more than this many comparisons per text.
COMPARISONS_PER_TEXT = 32


def _entries(texts: DataFrame, max_edits: int) -> DataFrame:
    """Emit each text once as the shorter side of a pair, and once per length difference (`surplus`) as the longer.

    `cuts` holds the segment boundaries, which are initially evenly spaced.
    """
    length_diffs = F.array(F.lit(None), *map(F.lit, range(max_edits + 1)))
    entries = texts.select(
        "*", F.explode(length_diffs).alias("surplus"), F.col("text").alias("rest")
    )
    split_points = F.array(
        *(
            F.floor(_probe_suffix_length() * i / (max_edits + 1))
            for i in range(1, max_edits + 1)
        )
    )
    return entries.where(_probe_suffix_length() >= 0).withColumns(
        {"bucket": F.xxhash64("block"), "cuts": split_points}
    )


def _probe_suffix_length() -> Column:
    """Return the length of `rest` on the shorter side of an entry's candidate pairs."""
    return F.length("rest") - F.coalesce("surplus", F.lit(0))


def _cut(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one bucket per potentially intact segment, and remove that segment from `rest`.

    For some i, segment i is intact with at most i edits before it. That segment is shifted by at most i,
    and the remaining edits must account for the rest of the length difference.
    """
    alignments = [
        F.struct(F.lit(segment).alias("piece"), F.lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment, shift, length_diff, remainder = map(
        F.col, ("piece", "shift", "surplus", "rest")
    )
    start = F.coalesce(F.get("cuts", segment - 1), F.lit(0)).cast("int") + shift
    end = F.coalesce(F.get("cuts", segment), _probe_suffix_length()).cast("int") + shift
    is_feasible = F.coalesce(
        F.abs(length_diff - shift) <= max_edits - segment, shift == 0
    )
    exploded = entries.select("*", F.inline(F.array(*alignments)))
    return exploded.where(
        is_feasible & (start >= 0) & (end <= F.length(remainder))
    ).select(
        "block",
        "text",
        "surplus",
        F.xxhash64(
            "bucket",
            _probe_suffix_length(),
            segment,
            remainder.substr(start + 1, end - start),
        ).alias("bucket"),
        F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias("rest"),
    )


def _balanced_split_points(entries: DataFrame, max_edits: int) -> DataFrame:
    """Compute split points (`cuts`) per bucket that give each segment an equal share of the character entropy.

    Any split points would find all pairs, but a segment shared by every text would only duplicate the bucket.
    """
    shorter = entries.where(F.col("surplus").isNull())
    chars = shorter.select(
        "bucket", F.posexplode(F.split("rest", "")).alias("position", "letter")
    )
    count = F.col("count").cast("double")
    entropy = F.log(F.sum(count) ** 2 / F.sum(count**2)) + 0.001
    positions = (
        chars.groupBy(*chars.columns)
        .count()
        .groupBy("bucket", "position")
        .agg(entropy.alias("variety"))
    )

    bucket_window = Window.partitionBy("bucket")
    cumulative_entropy = (
        F.sum("variety").over(bucket_window.orderBy("position")) - F.col("variety") / 2
    )
    shares = positions.withColumn(
        "share", cumulative_entropy / F.sum("variety").over(bucket_window)
    )
    split_points = [
        F.count_if(F.col("share") < i / (max_edits + 1))
        for i in range(1, max_edits + 1)
    ]
    return shares.groupBy("bucket").agg(F.array(*split_points).alias("cuts"))


def _oversized_buckets(entries: DataFrame, max_edits: int, threshold: int) -> DataFrame:
    """Return the buckets worth splitting again. Splitting remainders no longer than `max_edits` prunes no pairs."""
    n_shorter = F.count_if(
        F.col("surplus").isNull() & (F.length("rest") > max_edits)
    ).cast("double")
    n_longer = F.count("surplus")
    buckets = entries.groupBy("bucket").agg(
        (n_shorter * n_longer > threshold * (n_shorter + n_longer)).alias("crowded")
    )
    return buckets.where("crowded").select("bucket")


def find_similar_texts(
    texts: DataFrame, max_edits: int, split_threshold: int = COMPARISONS_PER_TEXT
) -> DataFrame:
    """Find pairs (`text`, `other`) within `max_edits` in each `block`, with their `distance`. Rows must be distinct."""
    finalized = []
    entries = _cut(_entries(texts, max_edits), max_edits)
    while not (
        oversized := materialize(
            _oversized_buckets(entries, max_edits, split_threshold)
        )
    ).isEmpty():
        finalized.append(skew_join(entries, oversized, ["bucket"], "left_anti"))
        entries = materialize(skew_join(entries, oversized, ["bucket"], "left_semi"))
        entries = _cut(
            skew_join(
                entries,
                materialize(_balanced_split_points(entries, max_edits)),
                ["bucket"],
            ),
            max_edits,
        )
        # Each split multiplies the number of entries, so raise the threshold for splitting again.
        split_threshold *= 2
    entries = union_all([*finalized, entries])

    length_diff = F.col("surplus")
    shorter = entries.where(length_diff.isNull()).drop("surplus")
    longer = entries.where(length_diff.isNotNull()).withColumnsRenamed(
        {"text": "other", "rest": "other_rest"}
    )
    pairs = skew_join(
        shorter,
        longer,
        ["bucket", "block"],
        where=(length_diff > 0) | (F.col("text") < F.col("other")),
    )
    # Remainders are cheaper to compare than full texts, and similar texts have similar remainders in some bucket.
    distance = F.when(
        F.levenshtein("rest", "other_rest", max_edits) >= 0,
        F.levenshtein("text", "other", max_edits),
    )
    return (
        pairs.select("block", "text", "other", distance.alias("distance"))
        .where(F.col("distance") >= 0)
        .distinct()
    )


def find_similar_rows(
    rows: DataFrame, max_edits: int, split_threshold: int = COMPARISONS_PER_TEXT
) -> DataFrame:
    """Find `id` pairs (`smaller`, `greater`) in the same `block` whose `text` values are within `max_edits`.

    Texts are deduplicated before comparison, and the IDs are joined back to the matches afterwards.
    """
    rows = materialize(rows)
    texts = materialize(rows.groupBy("block", "text").count())
    exact_matches = texts.where(F.col("count") > 1).selectExpr(
        "block", "text", "text AS other", "0 AS distance"
    )
    matches = find_similar_texts(
        texts.drop("count"), max_edits, split_threshold
    ).unionByName(exact_matches)
    other_rows = rows.selectExpr("id AS other_id", "block", "text AS other")
    is_unique_pair = (F.col("distance") > 0) | (F.col("id") < F.col("other_id"))
    pairs = skew_join(
        skew_join(matches, rows, ["block", "text"]),
        other_rows,
        ["block", "other"],
        where=is_unique_pair,
    )
    return pairs.select(
        F.least("id", "other_id").alias("smaller"),
        F.greatest("id", "other_id").alias("greater"),
        "distance",
    )
