"""Detect training documents that contain benchmark items.

The items are indexed with BM25, and each document passage is used as a query. A passage retrieves every item for which
it reaches a given fraction of the item's score against itself. Questions are also indexed separately, so a long answer
cannot dilute a question match. Retrieval ignores word order, so each hit is then verified by measuring the n-gram
overlap of the item's question and answer with the text around the passage.

Matching ignores case, punctuation, whitespace and differences between Unicode compatibility forms.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    list_array,
    map_texts,
    read_documents,
    store,
    sanitize_text,
)
from martwright.llm.wand import BlockMaxIndex
from martwright.llm.words import (
    Lexicon,
    TokenizedTexts,
    lexical_alphabet,
    sizes_to_offsets,
    offsets_to_run_ids,
)
from martwright.operators.joins import lacking_keys, lookup, skew_join
from martwright.sources.feeds import read_input

# Items are indexed in segments (the `piece` column) of at most this many words. Passages are twice as long and overlap
# by half, so a quoted segment is always fully contained in one passage.
SEGMENT_WORDS = 64
_K1, _B = 1.2, 0.75
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": "int64",
        "score": "double",
        "question_overlap": "double",
        "answer_overlap": "double",
    }
)
_LEAK_SCHEMA = (
    "item_id bigint, score double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a benchmark item as leaked.

    A passage retrieves an item if it reaches `least_score` of the item's or the question's BM25 self-score, and always
    if it contains `least_question_overlap` of the question's words. An item word is covered if it is part of an n-gram
    of length `run_words` that occurs near the passage. At least `least_words` words must be covered (all words, for a
    shorter item), and they must make up `least_overlap` of the item or `least_question_overlap` of its question.
    Items shorter than `run_words` never match.
    """

    least_score: float = 0.35
    run_words: int = 4
    least_words: int = 10
    least_overlap: float = 0.4
    least_question_overlap: float = 0.8

    def covered(self, tokens: list[int], context: list[int]) -> int:
        """Count the tokens of a question or answer that are part of an n-gram also found in `context`."""
        n = min(self.run_words, len(tokens))

        def iter_ngrams(words: list[int]) -> Iterator[tuple]:
            return zip(*(words[offset:] for offset in range(n)), strict=False)

        context_ngrams = set(iter_ngrams(context))
        return len(
            {
                i + j
                for i, ngram in enumerate(iter_ngrams(tokens))
                if ngram in context_ngrams
                for j in range(n)
            }
        )

    def overlaps(
        self, question: list[int], answer: list[int], context: list[int]
    ) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios, or None if the leak thresholds are not met."""
        q_hits = self.covered(question, context)
        a_hits = self.covered(answer, context)
        total = len(question + answer)
        ratios = q_hits / max(1, len(question)), a_hits / max(1, len(answer))
        meets_threshold = (
            q_hits + a_hits >= self.least_overlap * total
            or ratios[0] >= self.least_question_overlap
        )
        return (
            ratios
            if meets_threshold and q_hits + a_hits >= min(self.least_words, total)
            else None
        )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's `text`, returning item_id, question and answer.

    The answer is the text after the last non-trailing question mark, falling back to the last sentence.
    """
    text = sanitize_text()
    question, sentences = (
        F.regexp_substr(text, F.lit(rf"(?s)^.*{end}(?=\s++\S)"))
        for end in (r"\?", r"[.!]")
    )
    question = F.coalesce(question, sentences, text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()],
        lexical_alphabet(),
    )


def _hash_words(texts: pa.Array) -> list[pa.Array]:
    tokens = _tokenize(texts)
    return [list_array(tokens.firsts, tokens.hashes())]


def _hash_items(items: DataFrame, rule: LeakCriteria) -> DataFrame:
    """Deduplicate items, hash their question and answer words, drop short items and add the surrogate key `item`."""
    questions = items.select(
        F.col("item_id").cast("bigint"), F.col("question").alias("text"), "answer"
    ).distinct()
    answers = map_texts(
        questions,
        _hash_words,
        "question array<bigint>",
        ["item_id", F.col("answer").alias("text")],
    )
    hashed = map_texts(
        answers, _hash_words, "answer array<bigint>", ["item_id", "question"]
    )
    valid = hashed.withColumn("words", F.size("question") + F.size("answer")).where(
        F.col("words") >= rule.run_words
    )
    return store(valid.withColumn("item", F.monotonically_increasing_id()))


def _term_counts(items: DataFrame) -> DataFrame:
    """Count terms per segment as (item, piece, is_question, term, count). Question-only segments are numbered last."""
    parts = F.posexplode(F.array(F.concat("question", "answer"), "question")).alias(
        "part", "terms"
    )
    entries = items.select("item", "words", parts).withColumn("size", F.size("terms"))
    tokens = entries.select(
        "item", "words", "part", "size", F.posexplode("terms").alias("place", "term")
    )
    first_segment = F.col("part") * F.ceil(F.col("words") / SEGMENT_WORDS)
    segment = first_segment + F.floor(
        F.col("place") * F.ceil(F.col("size") / SEGMENT_WORDS) / F.col("size")
    )
    return tokens.groupBy(
        "item",
        segment.alias("piece"),
        (F.col("part") == 1).alias("is_question"),
        "term",
    ).count()


def _min_quote_contribution(fraction: float, segment_window: WindowSpec) -> Column:
    """Return a term's score contribution when only the lowest-weighted `fraction` of its segment's words is quoted."""
    impact_per_word = F.col("impact") / F.col("count")
    preceding_words = F.sum("count").over(
        segment_window.orderBy(impact_per_word, "term")
    ) - F.col("count")
    quoted_words = F.greatest(F.lit(1), fraction * F.col("length"))
    return impact_per_word * F.greatest(
        F.lit(0), F.least("count", quoted_words - preceding_words)
    )


def _build_postings(items: DataFrame, rule: LeakCriteria) -> DataFrame:
    """Build (term, item, piece, impact, bar) postings. `impact` is the BM25 weight divided by the segment's self-score.

    `bar` is the segment's retrieval threshold. For questions, it is low enough to retrieve every quote `rule` accepts.
    """
    segment_window = Window.partitionBy("item", "piece")
    counts = _term_counts(items).withColumn(
        "length", F.sum("count").over(segment_window)
    )
    num_segments, total_words = items.agg(
        F.sum(F.ceil(F.col("words") / SEGMENT_WORDS)), F.sum("words")
    ).first()

    doc_freq = F.count_if(~F.col("is_question"))
    idf = F.log1p((num_segments - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    length_norm = _K1 * (1 - _B + _B * F.col("length") * num_segments / total_words)
    weight = (
        F.col("rarity") * F.col("count") * (_K1 + 1) / (F.col("count") + length_norm)
    )
    with_idf = skew_join(counts, counts.groupBy("term").agg(idf), ["term"])
    impacts = with_idf.withColumn("impact", weight / F.sum(weight).over(segment_window))
    impacts = impacts.withColumn(
        "weakest", _min_quote_contribution(rule.least_question_overlap, segment_window)
    )
    threshold = F.least(
        F.lit(rule.least_score),
        F.when(F.col("is_question"), F.sum("weakest").over(segment_window)),
    )
    return store(
        impacts.select("term", "item", "piece", "impact", threshold.alias("bar"))
    )


class _IndexShard:
    """An index shard that fits in worker memory, along with the items needed to verify its hits."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakCriteria):
        self._items = items.sort_by("item")
        self._rule = rule
        terms, term_ids = np.unique(postings["term"].to_numpy(), return_inverse=True)
        item_indices = np.searchsorted(
            self._items["item"].to_numpy(), postings["item"].to_numpy()
        )
        segment_keys, segment_ids = np.unique(
            item_indices << 32 | postings["piece"].to_numpy(), return_inverse=True
        )
        self._terms = Lexicon(terms)
        self._item_of_piece = segment_keys >> 32
        # The index supports a single threshold, so scale up the impacts of segments that need a lower one.
        thresholds = postings["bar"].to_numpy()
        self._scales = np.ones(len(segment_keys))
        needs_scaling = thresholds < rule.least_score
        self._scales[segment_ids[needs_scaling]] = (
            rule.least_score / thresholds[needs_scaling]
        )
        impacts = postings["impact"].to_numpy() * self._scales[segment_ids]
        self._index = BlockMaxIndex(term_ids, segment_ids, impacts, rule.least_score)

    def _retrieve(
        self, tokens: TokenizedTexts, hashes: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Return the word offset and score of each matching passage, keyed by (text index, item index)."""
        passage_offsets = sizes_to_offsets(-(-np.diff(tokens.firsts) // SEGMENT_WORDS))
        positions, term_ids = self._terms.find(hashes)
        text_indices = offsets_to_run_ids(tokens.firsts)[positions]
        strides = (positions - tokens.firsts[text_indices]) // SEGMENT_WORDS
        base_pairs = (passage_offsets[text_indices] + strides) << 32 | term_ids
        pairs = np.sort(
            np.concatenate([base_pairs, base_pairs[strides > 0] - (1 << 32)])
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]

        hits = defaultdict(list)
        passage_to_text = offsets_to_run_ids(passage_offsets)
        for passage, segment, scaled_score in self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF
        ):
            text = passage_to_text[passage]
            score = scaled_score / self._scales[segment]
            hits[text, self._item_of_piece[segment]].append(
                ((passage - passage_offsets[text]) * SEGMENT_WORDS, score)
            )
        return hits

    def leaks(self, texts: pa.Array) -> list[pa.Array]:
        """Return the verified leaks in each text."""
        tokens = _tokenize(texts)
        hashes = tokens.hashes().view(np.int64)
        leaks = [[] for _ in range(len(texts))]
        for (text_index, item_index), passages in self._retrieve(
            tokens, hashes
        ).items():
            (item,) = self._items.slice(item_index, 1).to_pylist()
            text_hashes = hashes[
                tokens.firsts[text_index] : tokens.firsts[text_index + 1]
            ]
            context_mask = np.zeros(len(text_hashes), bool)
            for start, _ in passages:
                context_mask[
                    max(0, start - item["words"]) : start
                    + 2 * SEGMENT_WORDS
                    + item["words"]
                ] = True
            if overlaps := self._rule.overlaps(
                item["question"], item["answer"], text_hashes[context_mask].tolist()
            ):
                leaks[text_index].append(
                    (
                        item["item_id"],
                        round(max(score for _, score in passages), 6),
                        *overlaps,
                    )
                )
        return [pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakCriteria | None = None,
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return doc_id, item_id, score, question_overlap and answer_overlap for each item found in a document.

    `items` must have item_id, question and answer columns. The index is broadcast in shards of about `shard_words`
    words; each shard scans the documents once without shuffling them. Texts and items are never truncated.
    Null texts are treated as empty and match nothing, duplicate items count once, and each document row is processed
    independently, even if its id is null or duplicated. If either input is empty, the result is empty.
    """
    spark = docs.sparkSession
    rule = rule or LeakCriteria()
    leaks = spark.createDataFrame([], f"doc_id bigint, {_LEAK_SCHEMA}").limit(0)
    items = _hash_items(items, rule)
    num_shards = -(
        -(items.agg(F.sum(F.col("words") + F.size("question"))).first()[0] or 0)
        // shard_words
    )
    postings = _build_postings(items, rule) if num_shards else None
    for shard_id in range(num_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_id
        if len(shard_items := items.where(in_shard).toArrow()):
            shard = spark.sparkContext.broadcast(
                _IndexShard(shard_items, postings.where(in_shard).toArrow(), rule)
            )
            schema = f"leaks array<struct<{_LEAK_SCHEMA}>>"
            shard_leaks = map_texts(
                docs, lambda texts, shard=shard: shard.value.leaks(texts), schema
            )
            leaks = leaks.union(
                store(
                    shard_leaks.select(
                        F.col("doc_id").cast("bigint"), F.inline("leaks")
                    )
                )
            )
            shard.destroy()
    return leaks


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakCriteria | None = None
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. Rows sharing an id, including null, are dropped together."""
    return lacking_keys(docs, find_leaks(docs, items, rule).select("doc_id"))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table from `data_dir` and split its items into questions and answers."""
    return split_items(read_input(spark, data_dir, "benchmark"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: whether it contains benchmark items, how many, and the best match with its overlaps."""
    docs = read_documents(spark, data_dir)
    best_match = F.max(
        F.struct("score", "question_overlap", "answer_overlap", "item_id")
    ).alias("best")
    leaks = find_leaks(docs, read_benchmark_items(spark, data_dir)).distinct()
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    report = lookup(
        docs.select(F.col("doc_id").cast("bigint")),
        leaks_by_doc,
        "doc_id",
        {"n_items": 0},
    )
    return report.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )
