"""Exact Jaccard self-join on word shingles, with multi-ordering prefix filtering (based on Rong et al., 2013).

When all shingle sets are sorted by the same global ordering, any two sets that meet the threshold share a shingle in
their prefixes (their first few shingles). This holds for any ordering, so a pair must pass the filter under each one:

1. Rarest shingle first. This ordering generates the candidates and keeps boilerplate out of the prefixes.
2. Several random orderings, whose prefixes are stored with each text and prune candidates before any text is shuffled.

The remaining pairs are verified against the actual words. Candidate and match lists are never truncated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    list_array,
    map_batches,
    map_texts,
    read_documents,
    store,
    sanitize_text,
)
from martwright.llm.words import (
    TokenizedTexts,
    mix64,
    sizes_to_offsets,
    offsets_to_run_ids,
    spaced_alphabet,
    expand_ranges,
)
from martwright.operators.components import find_component_roots
from martwright.operators.joins import having_keys, lacking_keys, lookup, skew_join

# The number of probe texts per unresolved prefix shingle grows by this factor on each iteration.
_PROBE_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: texts match if their `width`-word shingle sets have a Jaccard similarity >= `percent`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. `random_orders` only affects performance.
    """

    width: int = 5
    percent: int = 80
    random_orders: int = 2

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and hashes of the texts' shingle sets."""
        return TokenizedTexts(texts.to_pylist(), spaced_alphabet()).shingle_sets(
            self.width
        )

    def probes(self, texts: pa.Array) -> list[pa.Array]:
        """Sample each text's shingles from a fixed hash range, sized to give about 1.5 times the prefix length."""
        offsets, shingles = self.sets(texts)
        in_range = shingles <= np.uint64(
            (2**64 - 1) * min(200, max(1, 3 * (100 - self.percent))) // 200
        )
        return [list_array(sizes_to_offsets(in_range)[offsets], shingles[in_range])]

    def random_prefixes(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's prefix under every random ordering. Hash truncation can only add false positives."""
        offsets, shingles = self.sets(texts)
        sizes = np.diff(offsets)
        lengths = np.minimum(sizes, sizes * (100 - self.percent) // 100 + 1)
        _, prefix_indices = expand_ranges(offsets[:-1], offsets[:-1] + lengths)
        row_ids = offsets_to_run_ids(offsets).view(np.uint64)
        shift = np.uint64(32)
        orderings = (
            np.sort(row_ids << shift | mix64(shingles, seed) >> shift)
            for seed in range(self.random_orders)
        )
        return [
            list_array(
                sizes_to_offsets(lengths), ranks[prefix_indices].astype(np.int32)
            )
            for ranks in orderings
        ]

    def compare(self, pairs: pa.RecordBatch) -> Iterator[Sequence]:
        """Yield the shingle intersection and union sizes for text pairs, computed from words rather than hashes."""

        def to_shingles(text: bytes) -> set[tuple]:
            words = text.lower().split()
            return set(
                zip(
                    *(words[offset:] for offset in range(min(self.width, len(words)))),
                    strict=False,
                )
            )

        intersection_sizes, union_sizes = [], []
        for texts in zip(
            pairs["left_text"].to_pylist(), pairs["right_text"].to_pylist(), strict=True
        ):
            left, right = map(to_shingles, texts)
            intersection_sizes.append(len(left & right))
            union_sizes.append(len(left) + len(right) - intersection_sizes[-1])
        yield pairs["left_id"], pairs["right_id"], pa.array(
            intersection_sizes
        ), pa.array(union_sizes)

    def suffices(self, overlap: Column, total: Column) -> Column:
        """Check whether `overlap` out of `total` shingles meets the similarity threshold."""
        return 100 * overlap >= self.percent * total


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _prefilter_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's shingle count and text digest. The digest is null if the document cannot have a match.

    A document cannot match if its rarest-first prefix contains only shingles unique to it. Counting a single hash
    range across the corpus rules out most documents this way, at a fraction of the cost of counting every shingle.
    """
    probes = map_texts(docs, config.probes, "probes array<bigint>").select(
        "doc_id", F.explode("probes")
    )
    doc_freqs = probes.groupBy("col").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_freqs.where(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )

    keep_cols = ["doc_id", _digest().alias("digest")]
    sizes = map_texts(
        docs,
        lambda texts: [np.diff(config.sets(texts)[0])],
        "n_shingles bigint",
        keep_cols,
    )
    by_id = sizes.groupBy("doc_id").agg(
        F.expr("max(struct(digest, n_shingles)) AS row"), F.count("*").alias("rows")
    )
    size = F.col("row.n_shingles")
    is_candidate = config.suffices(size - F.coalesce("unshared", F.lit(0)), size) | (
        F.col("rows") > 1
    )
    digest = F.when(is_candidate & (size > 0), F.col("row.digest"))
    return by_id.join(unique_counts, "doc_id", "left").select(
        "doc_id", size, digest.alias("digest")
    )


def _rarest_prefixes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build postings for the shared shingles in each text's rarest-first prefix.

    `reach` is the size of the largest set that can still match if this is the first shingle the two have in common.
    `unshared` counts the shingles unique to the text; these sort first and need no postings.
    """
    sets = map_texts(
        texts,
        lambda chunk: [list_array(*config.sets(chunk))],
        "shingles array<bigint>",
        ["text_id"],
    )
    with_size = sets.withColumn("size", F.size("shingles"))
    shingles = with_size.select(
        "text_id", "size", F.explode("shingles").alias("shingle")
    )
    doc_freqs = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    freq_desc_window = Window.partitionBy("text_id").orderBy(
        F.desc("holders"), "shingle"
    )
    unbounded_window = freq_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = skew_join(
        shingles, doc_freqs.hint("shuffle_hash"), ["shingle"]
    ).withColumns(
        {
            "rest": F.row_number().over(freq_desc_window).cast("bigint"),
            "shared": F.count("*").over(unbounded_window),
        }
    )
    return ranked.where(
        config.suffices(F.col("rest"), F.col("size").cast("bigint"))
    ).select(
        "shingle",
        "text_id",
        "size",
        F.expr(f"rest * {100 + config.percent} div {config.percent} - size").alias(
            "reach"
        ),
        (F.col("size") - F.col("shared")).alias("unshared"),
        F.col("text_id").alias("component"),
    )


def _find_candidate_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return text pairs from different components that share a prefix shingle and satisfy both `reach` size bounds."""

    def pack_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "shingle", F.struct("text_id", "size", "reach", "component").alias(alias)
        )

    is_candidate = F.expr(
        "a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
    )
    pairs = skew_join(
        pack_side(postings, "a"),
        pack_side(probes, "b"),
        ["shingle"],
        where=is_candidate,
    )
    text_ids = F.col("a.text_id"), F.col("b.text_id")
    return pairs.select(
        F.least(*text_ids).alias("left_id"), F.greatest(*text_ids).alias("right_id")
    ).distinct()


def _select_active_postings(postings: DataFrame, quota: int) -> DataFrame:
    """Return the postings that could still merge two components, with `seeks` flagging this iteration's probes.

    Each shingle's probes are the text with the fewest unshared shingles, plus about `quota` texts sampled from
    outside the largest component.
    """
    hash_fraction = F.pmod(F.xxhash64("text_id"), F.lit(1 << 30)) / (1 << 30)
    outlier_score = F.col("unshared") + hash_fraction
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("texts"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.min(outlier_score).alias("oddness"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max_by("component", "texts").alias("largest"),
        (F.sum("texts") - F.max("texts")).alias("outsiders"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min("oddness").alias("least_oddness"),
    )
    in_size_bounds = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    active = skew_join(
        postings,
        shingle_stats.where(F.col("outsiders") > 0),
        ["shingle"],
        where=in_size_bounds,
    )
    is_sampled = (F.col("component") != F.col("largest")) & (
        hash_fraction * F.col("outsiders") < float(quota)
    )
    return active.select(
        *postings.columns,
        (is_sampled | (outlier_score == F.col("least_oddness"))).alias("seeks"),
    )


class JaccardJoin:
    """Similarity self-join over a corpus. The constructor eagerly builds the index used by `pairs` and `components`.

    Texts are never truncated. A text shorter than the shingle width is treated as a single shingle; null texts and
    texts without words match nothing. Rows with a null id are excluded. Rows sharing an id are treated as one document,
    using the text with the greatest SHA-256. The threshold is inclusive, and empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig | None = None):
        self.similarity = config = config or SimilarityConfig()
        self._orders = [f"prefix_{i}" for i in range(config.random_orders)]
        docs = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        ).dropna(subset="doc_id")
        self._screened = store(_prefilter_documents(docs, config))
        self._originals = store(
            self._screened.dropna()
            .groupBy("digest")
            .agg(F.min("doc_id").alias("text_id"))
        )

        canonical_docs = having_keys(
            docs.withColumnRenamed("doc_id", "text_id"),
            self._originals.select("text_id"),
        )
        texts = canonical_docs.groupBy("text_id").agg(
            F.max_by("text", _digest()).alias("text")
        )
        prefix_schema = ", ".join(f"{name} array<int>" for name in self._orders)
        self._texts = store(
            map_texts(texts, config.random_prefixes, prefix_schema, ["text_id", "text"])
        )

    def members(self) -> DataFrame:
        """Return doc_id, n_shingles and text_id, the smallest id with identical text and the id used in `pairs`."""
        singletons = self._screened.where(F.col("digest").isNull()).withColumn(
            "text_id", F.col("doc_id")
        )
        return (
            skew_join(self._screened.dropna(), self._originals, ["digest"])
            .unionByName(singletons)
            .drop("digest")
        )

    def pairs(self) -> DataFrame:
        """Return left_id, right_id and similarity for every matching pair of distinct texts.

        The number of pairs is quadratic in the size of a near-duplicate cluster. `components` avoids enumerating them.
        """
        postings = store(_rarest_prefixes(self._texts, self.similarity))
        return self._links(_find_candidate_pairs(postings, postings))

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id, the smallest id in the document's connected component.

        Each iteration compares a few probe texts per prefix shingle with the rest, then removes them from that posting
        list. Already connected texts are not compared, and a shingle is resolved once all its texts are connected. A
        large near-duplicate cluster thus costs about one comparison per member, and no edge between components is lost.
        """
        postings = store(_rarest_prefixes(self._texts, self.similarity))
        roots = postings.select("text_id", F.col("component").alias("root")).limit(0)
        root, quota = F.coalesce("root", "text_id"), 0
        while not (active := store(_select_active_postings(postings, quota))).isEmpty():
            edges = self._links(
                _find_candidate_pairs(active.where("seeks"), active)
            ).select("right_id", "left_id")
            roots = find_component_roots(
                roots.union(edges).toDF("node", "parent")
            ).toDF("text_id", "root")
            remaining = lookup(active.where(~F.col("seeks")), roots, "text_id")
            postings = store(
                remaining.withColumn("component", root).drop("seeks", "root")
            )
            quota = max(1, quota) * _PROBE_GROWTH_FACTOR
        return lookup(self.members(), roots, "text_id").select(
            "doc_id", "n_shingles", root.alias("component_id")
        )

    def _attach(self, pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join `columns` from both texts onto each pair. Texts not referenced by any pair are not shuffled."""
        pairs = store(pairs)
        texts = having_keys(
            self._texts,
            pairs.select(F.explode(F.array("left_id", "right_id")).alias("text_id")),
        )
        for side in ("right", "left"):
            renamed = texts.select("text_id", *columns).toDF(
                *(f"{side}_{name}" for name in ("id", *columns))
            )
            pairs = skew_join(pairs, renamed, [f"{side}_id"])
        return pairs

    def _links(self, candidates: DataFrame) -> DataFrame:
        filtered = self._attach(candidates, self._orders)
        for name in self._orders:
            filtered = filtered.where(F.arrays_overlap(f"left_{name}", f"right_{name}"))
        texts = self._attach(filtered.select("left_id", "right_id"), ["text"])
        as_bytes = texts.withColumns(
            {name: F.col(name).cast("binary") for name in ("left_text", "right_text")}
        )
        schema = "left_id bigint, right_id bigint, shared bigint, either bigint"
        overlap, total = F.col("shared"), F.col("either")
        matches = map_batches(as_bytes, self.similarity.compare, schema).where(
            self.similarity.suffices(overlap, total)
        )
        return matches.select(
            "left_id", "right_id", (overlap / total).alias("similarity")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns. Rows with null ids are kept."""
    components = JaccardJoin(docs, config).components()
    return lacking_keys(
        docs,
        store(
            components.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
        ),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its near-duplicate component at a threshold of 0.8."""
    return JaccardJoin(read_documents(spark, data_dir)).components()
