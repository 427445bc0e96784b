"""Detect toxic documents and their offending sentences, training on document-level labels only.

A document is modelled as a bag of sentences and is toxic if any sentence is toxic (noisy-or):

    P(document) = 1 - (1 - leak) * product over its sentences of (1 - P(sentence))

A sentence's probability is a logistic function of its cues: the word, stem and bigram features that indicate toxicity.
Each word contributes only its strongest cue. Cues are selected in Spark from feature counts over the labelled sample.
A sentence without cues has probability 0, so length alone never makes a document toxic; `leak` accounts for toxic
labels that no cue explains.

A high-confidence cue flags its sentence regardless of context. Low-confidence cues are rare or also have benign uses,
so it takes about two of them close together to reject a text. An isolated (stray) one is down-weighted in the document
score, since long texts contain a few by chance. Scoring is independent of text length: adding clean text around a
passage changes neither its score nor its offending sentences.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    iter_chunk_slices,
    is_held_out,
    sample_labelled_rows,
    list_array,
    map_texts,
    prepare_workers,
    read_documents,
    store,
    read_training_labels,
    sanitize_text,
)
from martwright.llm.words import (
    Lexicon,
    TokenizedTexts,
    lexical_alphabet,
    mix64,
    sizes_to_offsets,
    offsets_to_run_ids,
)

THRESHOLD = 0.7

_SENTENCE_ENDS = [ord(char) for char in ".!?\n。！？"]
_STEM_LETTERS = (4, 6)
# Intercept: the log-odds of a sentence before its cue weights are added.
_BASE_LOGIT = -5.0
# A cue's minimum G statistic (p < 0.001) and minimum ratio of toxic to clean document frequency.
_LEAST_EVIDENCE, _LEAST_LIFT = 10.8, 2
_NUM_MINHASHES = 4
# Prior odds against a feature being a real cue, per sampled document: larger samples yield more spurious features.
_SPURIOUS_CUE_ODDS = 3
# The minimum probability of a high-confidence cue, and the factor that discounts the prior probability of other cues,
# which seldom explain the labels on their own.
_SURE_CHANCE, _DOUBTFUL_SHARE = 0.985, 0.61
# A low-confidence cue is isolated if no other cue is within this many words. The odds of a sentence with only
# isolated cues are scaled by this factor.
_NEARBY_WORDS, _STRAY_ODDS = 100, 1 / 30
_PRIOR_PRECISION, _FAINTEST_CUE = 2.0, 0.1
_STEPS, _STEP_SIZE = 300, 0.2


class _Sentences:
    """Sentence boundaries and hashed word features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts.to_pylist(), lexical_alphabet())
        sentence_ends = np.flatnonzero(
            np.isin(words.points, _SENTENCE_ENDS, kind="sort")
        )
        self.first_words = np.union1d([0], np.searchsorted(words.starts, sentence_ends))
        self.firsts = np.searchsorted(self.first_words, words.firsts)
        word_hashes = words.hashes()
        prev_hashes = np.roll(word_hashes, 1)
        prev_hashes[self.first_words[:-1]] = 0
        stem_hashes = [mix64(words.hashes(length), length) for length in _STEM_LETTERS]
        self.features = np.stack(
            [word_hashes, *stem_hashes, mix64(prev_hashes) ^ word_hashes], axis=1
        )

    def hits(
        self, cues: Lexicon, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sentence id, strongest cue id and isolation flag of each word matching a cue, in text order."""
        positions, cue_ids = cues.find(self.features.ravel())
        word_ids = positions // self.features.shape[1]
        cue_ids = cue_ids[np.lexsort((-priors[cue_ids], word_ids))]
        is_first = np.diff(word_ids, prepend=-1) > 0
        word_ids = word_ids[is_first]
        cue_ids = cue_ids[is_first]
        return (
            np.searchsorted(self.first_words, word_ids, "right") - 1,
            cue_ids,
            self._are_stray(word_ids, priors[cue_ids]),
        )

    def _are_stray(self, word_ids: np.ndarray, priors: np.ndarray) -> np.ndarray:
        """Flag low-confidence cues with no other cue nearby in the same text. Weak cues never count as neighbours."""
        is_isolated = priors < _probability_to_weight(_SURE_CHANCE)
        informative = np.flatnonzero(priors >= _probability_to_weight(_FAINTEST_CUE))
        text_ids = np.searchsorted(self.words.firsts, word_ids[informative], "right")
        is_near_next = (np.diff(word_ids[informative]) <= _NEARBY_WORDS) & (
            np.diff(text_ids) == 0
        )
        is_isolated[informative[:-1][is_near_next]] = is_isolated[
            informative[1:][is_near_next]
        ] = False
        return is_isolated

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's span from first to last word, as code point offsets within its own text."""
        text_starts = self.words.text_starts[
            np.searchsorted(self.firsts, sentence_ids, "right") - 1
        ]
        first_words = self.first_words[sentence_ids]
        last_words = self.first_words[sentence_ids + 1] - 1
        return (
            self.words.starts[first_words] - text_starts,
            self.words.ends[last_words] - text_starts,
        )


def _probability_to_weight(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability)) - _BASE_LOGIT


def _sentence_penalties(
    sentence_ids: np.ndarray, is_isolated: np.ndarray
) -> np.ndarray:
    """Return each sentence's log-odds penalty in the document score: zero unless all its cues are isolated."""
    return (np.bincount(sentence_ids, ~is_isolated) == 0) * -np.log(_STRAY_ODDS)


def _minhash_signatures(texts: pa.Array) -> list[pa.Array]:
    offsets, shingles = TokenizedTexts(
        texts.to_pylist(), lexical_alphabet()
    ).shingle_sets(5)
    has_words = np.diff(offsets) > 0
    minhashes = [
        np.minimum.reduceat(mix64(shingles, seed), offsets[:-1][has_words])
        for seed in range(_NUM_MINHASHES)
    ]
    return [
        list_array(
            sizes_to_offsets(has_words * _NUM_MINHASHES),
            np.stack(minhashes, axis=1).ravel(),
        )
    ]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates: documents that share most of their MinHash values with documents of lower doc_id.

    Many copies of one toxic text would otherwise make all its words look like cues.
    """
    hashed = store(
        map_texts(
            sample,
            _minhash_signatures,
            "signatures array<bigint>",
            ["doc_id", "label", "text"],
        )
    )
    min_ids = (
        hashed.select("doc_id", F.explode("signatures"))
        .groupBy("col")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    retained_ids = store(
        min_ids.groupBy("doc_id").count().where(F.col("count") >= _NUM_MINHASHES / 2)
    )
    return hashed.join(F.broadcast(retained_ids), "doc_id", "left_semi")


def _feature_lists(texts: pa.Array) -> list[pa.Array]:
    sentences = _Sentences(texts)
    return [
        list_array(
            sentences.words.firsts * sentences.features.shape[1],
            sentences.features.ravel(),
        )
    ]


def _g_statistic(table: Sequence[Sequence[Column]]) -> Column:
    def sum_xlogx(counts: Sequence[Column]) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    row_totals = [a + b for a, b in table]
    column_totals = [a + b for a, b in zip(*table, strict=True)]
    cells = [cell for row in table for cell in row]
    return 2 * (
        sum_xlogx(cells)
        - sum_xlogx(row_totals)
        - sum_xlogx(column_totals)
        + sum_xlogx([sum(row_totals)])
    )


def _select_cues(sample: DataFrame, max_cues: int) -> tuple[Lexicon, np.ndarray]:
    """Return the features most strongly associated with toxic documents, with a univariate prior weight for each.

    The weight reflects both the cue's lift in toxic rate and its statistical significance.
    """
    num_docs, total_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    total_clean = num_docs - total_toxic
    doc_features = map_texts(
        sample, _feature_lists, "features array<bigint>", ["label"]
    )
    features = doc_features.select(
        "label", F.explode(F.array_distinct("features")).alias("feature")
    )
    counts = features.groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("documents")
    )
    num_toxic = F.col("toxic")
    num_clean = F.col("documents") - F.col("toxic")
    g_stat = _g_statistic(
        [(num_toxic, num_clean), (total_toxic - num_toxic, total_clean - num_clean)]
    )
    candidates = counts.where(
        (num_toxic > 1)
        & (num_toxic * total_clean > _LEAST_LIFT * num_clean * total_toxic)
    )
    lift = 1 - (num_clean + 0.2) / (num_toxic + num_clean + 0.4) * num_docs / max(
        1, total_clean
    )
    probability = (
        lift / (1 + _SPURIOUS_CUE_ODDS * num_docs * F.exp(-g_stat / 2))
    ).alias("chance")
    significant = (
        candidates.where(g_stat >= _LEAST_EVIDENCE)
        .select("feature", probability)
        .where(F.col("chance") > 0)
    )
    cues = (
        significant.orderBy(F.desc("chance"), "feature")
        .limit(max_cues)
        .toArrow()
        .sort_by("feature")
    )
    probabilities = cues["chance"].to_numpy()
    probabilities = np.where(
        probabilities >= _SURE_CHANCE, probabilities, _DOUBTFUL_SHARE * probabilities
    )
    return Lexicon(cues["feature"].to_numpy()), _probability_to_weight(probabilities)


def _fit_noisy_or(bags: pa.Table, priors: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the cue weights and the leak logit to the labels with the Adam optimizer.

    Each weight is regularized towards its prior. Otherwise a cue would get no weight just because it always co-occurs
    with other cues in the sample.
    """
    is_toxic = bags["label"].to_numpy() == 1
    sentences = bags["sentences"].combine_chunks()
    cue_ids = bags["cues"].combine_chunks().flatten().to_numpy()
    sentence_keys = (
        sentences.value_parent_indices().to_numpy().astype(np.int64) << 32
        | sentences.flatten().to_numpy()
    )
    sentence_keys, sentence_ids = np.unique(sentence_keys, return_inverse=True)
    bag_ids = sentence_keys >> 32
    is_isolated = (
        bags["stray"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    base_logits = _BASE_LOGIT - _sentence_penalties(sentence_ids, is_isolated)

    params = np.append(priors, -3.0)
    momentum = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        logits = base_logits + np.bincount(
            sentence_ids, params[cue_ids], len(sentence_keys)
        )
        leak = _sigmoid(params[-1])
        hazards = np.bincount(
            bag_ids, np.logaddexp(0, logits), len(is_toxic)
        ) - np.log1p(-leak)
        bag_grads = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        cue_grads = np.bincount(
            cue_ids, (bag_grads[bag_ids] * _sigmoid(logits))[sentence_ids], len(priors)
        )
        # Pseudo-counts of 1 clean and 0.1 toxic documents keep the leak away from 0 and 1.
        gradient = np.append(
            cue_grads + _PRIOR_PRECISION * (params[:-1] - priors),
            (bag_grads.sum() + 1.1) * leak - 0.1,
        )
        momentum = 0.8 * momentum + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * momentum
            / (np.sqrt(second_moment) + 1e-9)
        )
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or toxicity classifier over weighted cues. A document's score depends only on its full text."""

    cues: Lexicon
    priors: np.ndarray
    weights: np.ndarray
    leak_logit: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 20_000,
        max_cues: int = 50_000,
    ) -> Self:
        """Train on `labels` (doc_id, label of 0 or 1), using at most `sample_size` labelled documents.

        Only the sample's occurrences of at most `max_cues` cues are collected to the driver. Without toxic examples
        the model has no cues and gives every text a low score.
        """
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        sample = _deduplicate_sample(sample_labelled_rows(texts, labels, sample_size))
        cues, priors = _select_cues(sample, max_cues)

        def find_cue_hits(chunk: pa.Array) -> list[pa.Array]:
            sentences = _Sentences(chunk)
            hit_sentences, hit_cues, is_isolated = sentences.hits(cues, priors)
            offsets = np.searchsorted(hit_sentences, sentences.firsts)
            return [
                list_array(offsets, values)
                for values in (hit_sentences, hit_cues, is_isolated)
            ]

        schema = "sentences array<bigint>, cues array<bigint>, stray array<boolean>"
        bags = (
            map_texts(sample, find_cue_hits, schema, ["doc_id", "label"])
            .toArrow()
            .sort_by("doc_id")
        )
        weights, leak_logit = _fit_noisy_or(bags, priors)
        # Prune weak cues: they carry little signal, but would accumulate enough to flag any very long text.
        is_informative = _sigmoid(_BASE_LOGIT + weights) >= _FAINTEST_CUE
        return cls(
            Lexicon(cues.hashes[is_informative]),
            priors[is_informative],
            weights[is_informative],
            leak_logit,
        )

    def _assess(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        sentences = _Sentences(texts)
        hit_sentences, hit_cues, is_isolated = sentences.hits(self.cues, self.priors)
        candidates, candidate_indices = np.unique(hit_sentences, return_inverse=True)
        text_ids = offsets_to_run_ids(np.searchsorted(candidates, sentences.firsts))
        logits = _BASE_LOGIT + np.bincount(
            candidate_indices, self.weights[hit_cues], len(candidates)
        )
        adjusted_logits = logits - _sentence_penalties(candidate_indices, is_isolated)
        hazards = np.bincount(
            text_ids, np.logaddexp(0, adjusted_logits), len(texts)
        ) + np.logaddexp(0, self.leak_logit)
        offending = candidates[logits >= 0]
        fields = [*sentences.spans(offending), _sigmoid(logits[logits >= 0])]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return -np.expm1(-hazards), list_array(
            np.searchsorted(offending, sentences.firsts), spans
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, score and `offending`: code point spans of sentences with a toxic probability of 0.5 or more.

        Sentences are listed without the isolation penalty, so a low-scoring document may still list one with an
        isolated cue. Every row is scored, even with a null or duplicate id. Null or empty text scores the leak
        probability.
        """
        schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
        return map_texts(docs, self._assess, schema)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below the threshold. Preserves all columns and needs no shuffle."""
        prepare_workers(docs.sparkSession)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            self._assess(texts[chunk])[0]
                            for chunk in iter_chunk_slices(texts)
                        ),
                    ]
                )
            )

        return docs.where(toxicity(sanitize_text()) < threshold)


def fit_to_labels(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the labelled documents in `data_dir`, excluding the held-out set."""
    return ToxicityModel.fit(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir, "toxic")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its offending sentences as start:end spans."""
    scored = fit_to_labels(spark, data_dir).score(read_documents(spark, data_dir))
    spans = F.transform(
        "offending", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending_sentences"),
    )
