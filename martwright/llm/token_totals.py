"""Incrementally maintains token totals by source, language and tokenizer version, without recounting the corpus.

Each batch produces delta entries: the new counts for its documents minus the counts that earlier batches recorded for
them. The new totals are the previous totals plus these deltas. Both are written to a per-batch directory, and a batch
is committed only once its marker file exists. A partly written batch therefore has no effect, and a replayed batch is
detected by its id.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.corpus import BATCH_BYTES, list_array, map_texts, store
from martwright.llm.tokens import Vocabulary
from martwright.operators.joins import having_keys
from martwright.sources.files import Folder
from martwright.sources.scratch import scratch_scope

_GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return doc_id, source, lang, tokenizer and tokens for every row and tokenizer. Null text has zero tokens."""

    def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
        counts = np.stack(
            [np.diff(vocabulary.encode(texts)[0]) for vocabulary in vocabularies],
            axis=1,
        )
        return [
            list_array(np.arange(len(texts) + 1) * len(vocabularies), counts.ravel())
        ]

    passthrough_cols = [
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
    ]
    token_counts = map_texts(
        docs, count_batch_tokens, "counts array<bigint>", passthrough_cols, BATCH_BYTES
    )
    counts_by_version = F.map_from_arrays(
        F.lit([vocabulary.version for vocabulary in vocabularies]), "counts"
    )
    return token_counts.select(
        "doc_id",
        "source",
        "lang",
        F.explode(counts_by_version).alias("tokenizer", "tokens"),
    )


def _compute_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


class TokenLedger:
    """Token totals persisted at a storage location. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, location: str, vocabularies: Sequence[Vocabulary]
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._vocabularies = vocabularies
        self._folder.make("committed")

    def _committed(self) -> dict[str, str]:
        """Map each committed batch id to its directory, oldest first."""
        markers = sorted(
            name for name in self._folder.names("committed") if name.isdigit()
        )
        return dict(
            self._folder.read_text(f"committed/{name}").rsplit("\n", 1)
            for name in markers
        )

    def _read(self, batch_dirs: Sequence[str], dataset: str, schema: str) -> DataFrame:
        paths = [self._folder / f"{batch_dir}/{dataset}" for batch_dir in batch_dirs]
        return self._spark.read.schema(schema).parquet(*paths)

    def totals(self) -> DataFrame:
        """Return document and token totals by source, lang and tokenizer, omitting groups with no documents left."""
        return self._read(
            list(self._committed().values())[-1:], "totals", _TOTALS_SCHEMA
        )

    def entries(self) -> DataFrame:
        """Return all committed delta entries, which sum to the totals."""
        return self._read(list(self._committed().values()), "entries", _ENTRIES_SCHEMA)

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch idempotently. Return True if it is new, or False if `batch_id` was already committed.

        `upserts` (doc_id, text, source, lang) replace all counts recorded for their ids, across tokenizer versions.
        `deletes` (doc_id) remove those counts; unknown ids are ignored, and an id in both is upserted. Duplicate
        upserts each count as a document. A null id, source or language is treated as a regular value, null text has
        zero tokens, and text is never truncated. An empty batch leaves the totals unchanged.
        """
        committed = self._committed()
        if batch_id in committed:
            return False
        prior_dirs = list(committed.values())
        batch_dir = self._folder.claim("batch-")
        with scratch_scope(self._spark):
            additions = self._read([], "entries", _ENTRIES_SCHEMA)
            if upserts is not None:
                additions = store(
                    count_tokens(upserts, self._vocabularies).withColumn(
                        "documents", F.lit(1)
                    )
                )
            affected_ids = additions.select("doc_id")
            if deletes is not None:
                affected_ids = affected_ids.union(
                    store(deletes.select(F.col("doc_id").cast("bigint")))
                )
            prior_entries = self._read(prior_dirs, "entries", _ENTRIES_SCHEMA)
            superseded = (
                having_keys(prior_entries, affected_ids)
                if prior_dirs
                else prior_entries
            )
            reversals = superseded.withColumns(
                {"documents": -F.col("documents"), "tokens": -F.col("tokens")}
            )
            _compute_net_totals(
                reversals.unionByName(additions), "doc_id", *_GROUP_KEYS
            ).write.parquet(self._folder / f"{batch_dir}/entries")
        deltas = self._read([batch_dir], "entries", _ENTRIES_SCHEMA).drop("doc_id")
        totals = _compute_net_totals(
            self._read(prior_dirs[-1:], "totals", _TOTALS_SCHEMA).unionByName(deltas),
            *_GROUP_KEYS,
        )
        totals.write.parquet(self._folder / f"{batch_dir}/totals")
        self._folder.write_text(
            f"committed/{len(committed):09d}", f"{batch_id}\n{batch_dir}"
        )
        return True
