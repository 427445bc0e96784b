"""Scores document quality using co-training (Blum and Mitchell, 1998).

One classifier uses only a document's text and the other only its metadata. In each round, both score all unlabelled
documents, and each adds its most confident predictions to the other's training set as pseudo-labels. Some true labels
are held out to calibrate both classifiers, so that their confidences are comparable, and to fit the final blend of the
two views. An uninformative view is never confident, so it contributes no pseudo-labels and gets no weight.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    is_held_out,
    sample_labelled_rows,
    list_array,
    map_batches,
    map_texts,
    read_documents,
    store,
    read_training_labels,
)
from martwright.llm.words import (
    TokenizedTexts,
    all_characters,
    offsets_to_run_ids,
    spaced_alphabet,
)
from martwright.operators.joins import having_keys, union_all

VIEWS = ("content", "metadata")
_WORD_BUCKETS, _METADATA_BUCKETS = 64, 256
_FEATURE_DIMS = {"content": 2 * 15 + _WORD_BUCKETS, "metadata": _METADATA_BUCKETS}
# Every Nth labelled document is held out for calibration.
_CALIBRATION_EVERY = 4


@cache
def _character_classes() -> np.ndarray:
    """Map code points to 0 for symbols, or 1 to 6 for letters, capitals, digits, whitespace, newlines, punctuation."""
    characters = all_characters()
    checks = (np.char.isalpha, np.char.isupper, np.char.isdigit, np.char.isspace)
    classes = np.zeros(len(characters), np.uint8)
    for class_id, members in enumerate(
        [*(check(characters) for check in checks), list(b"\n"), list(b".,;:?'\"()-")], 1
    ):
        classes[members] = class_id
    return classes


def _content_features(texts: pa.Array) -> list[pa.Array]:
    """Compute character class and word length frequencies, repetition rates, length and hashed word frequencies."""
    words = TokenizedTexts(texts.to_pylist(), spaced_alphabet())
    num_texts = len(texts)
    word_text_ids = offsets_to_run_ids(words.firsts)
    word_counts = np.diff(words.firsts)

    def compute_frequencies(
        text_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_ids * num_bins + bins, minlength=num_texts * num_bins
        ).reshape(num_texts, num_bins)
        return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))

    def compute_repetition(n: int) -> np.ndarray:
        return 1 - np.maximum(1, np.diff(words.shingle_sets(n)[0])) / np.maximum(
            1, word_counts - n + 1
        )

    char_freqs = compute_frequencies(
        offsets_to_run_ids(words.text_starts), _character_classes()[words.points], 7
    )
    length_freqs = compute_frequencies(
        word_text_ids, np.digitize(words.ends - words.starts, [2, 5, 16]), 4
    )
    stats = np.column_stack(
        [
            char_freqs,
            length_freqs,
            *map(compute_repetition, (1, 2, 5)),
            np.log1p(word_counts) / 10,
        ]
    )
    word_freqs = compute_frequencies(
        word_text_ids, words.hashes().view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
    )
    features = (
        np.hstack([4 * stats, 4 * np.sqrt(stats), np.sqrt(word_freqs)])
        .round(2)
        .astype(np.float32)
    )
    return [list_array(np.arange(num_texts + 1) * features.shape[1], features.ravel())]


def _metadata_features(docs: DataFrame) -> Column:
    """Build hashed features from source, language, size bucket and, if there is a url column, its host and section."""
    size_bucket = F.floor(F.log2(F.greatest(F.col("n_chars"), F.lit(1))))
    features = [["source"], ["lang"], [size_bucket], ["source", "lang"]]
    if "url" in docs.columns:
        features += [
            [
                F.regexp_extract(
                    F.col("url").cast("string"), r"//([^/]*)(/[^/?#]*)?", group
                )
            ]
            for group in (0, 1)
        ]
    buckets = (
        F.pmod(F.xxhash64(F.lit(i), *cols), F.lit(_METADATA_BUCKETS))
        for i, cols in enumerate(features)
    )
    return F.array(*buckets).alias("metadata")


def describe(docs: DataFrame) -> DataFrame:
    """Materialize doc_id and both feature views per row of `docs` (doc_id, text, source, lang, n_chars, optional url)."""
    return store(
        map_texts(
            docs,
            _content_features,
            "content array<float>",
            ["doc_id", _metadata_features(docs)],
        )
    )


def _build_feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    values = pa.table(rows)[view].combine_chunks().flatten().to_numpy()
    if view == "content" or not len(rows):
        return values.reshape(len(rows), _FEATURE_DIMS[view])
    matrix = np.zeros((len(rows), _METADATA_BUCKETS), np.float32)
    np.put_along_axis(matrix, values.reshape(len(rows), -1), 1, axis=1)
    return matrix


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class _LogisticModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> Self:
        """Fit ridge logistic regression with Newton's method. With no training rows, every probability is 0.5."""
        inputs = np.column_stack([features, np.ones(len(labels))])
        ridge = np.append(np.ones(features.shape[1]), 0.1)
        coefficients = np.zeros(inputs.shape[1])
        for _ in range(30):
            probs = _sigmoid(inputs @ coefficients)
            gradient = (
                inputs.T @ (sample_weight * (probs - labels)) + ridge * coefficients
            )
            step = np.linalg.solve(
                (inputs.T * (sample_weight * probs * (1 - probs))) @ inputs
                + np.diag(ridge),
                gradient,
            )
            coefficients -= step / max(1, np.abs(step).max() / 2)
            if np.abs(step).max() < 1e-4:
                break
        return cls(coefficients[:-1], coefficients[-1])

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training limits, which also bound the data collected to the driver.

    At most `sample_size` labelled documents are used. In each of the `rounds`, each view pseudo-labels at most
    `handed_over` documents, following the class balance of the true labels. A pseudo-label needs a predicted
    probability of at least `confidence`, and has a sample weight of `trust` relative to a true label.
    """

    sample_size: int = 20_000
    rounds: int = 3
    handed_over: int = 1_000
    confidence: float = 0.95
    trust: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the blend of the two, and how many pseudo-labels each view `received`."""

    views: dict[str, _LogisticModel]
    blend: _LogisticModel
    received: dict[str, int]

    @classmethod
    def _from_examples(
        cls, examples: dict[str, pa.Table], calibration: pa.Table
    ) -> Self:
        models = {}
        true_labels = calibration["label"].to_numpy()
        for view, rows in examples.items():
            raw = _LogisticModel.fit(
                _build_feature_matrix(rows, view),
                rows["label"].to_numpy(),
                rows["weight"].to_numpy(),
            )
            scaling = _LogisticModel.fit(
                raw.logits(_build_feature_matrix(calibration, view))[:, None],
                true_labels,
            )
            models[view] = _LogisticModel(
                raw.weights * scaling.weights[0],
                raw.bias * scaling.weights[0] + scaling.bias,
            )
        logits = np.column_stack(
            [
                models[view].logits(_build_feature_matrix(calibration, view))
                for view in VIEWS
            ]
        )
        pseudo_label_counts = {
            view: len(rows) - rows["teacher"].null_count
            for view, rows in examples.items()
        }
        return cls(models, _LogisticModel.fit(logits, true_labels), pseudo_label_counts)

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        config: CoTrainingConfig | None = None,
    ) -> Self:
        """Train on the output of `describe` and `labels` (doc_id, label: 1 for good). Null labels mean unlabelled."""
        config = config or CoTrainingConfig()
        columns = ["doc_id", *VIEWS, "label", "weight", "teacher"]
        true_label_cols = {"weight": F.lit(1.0), "teacher": F.lit(None).cast("string")}
        sample = (
            sample_labelled_rows(features, labels, config.sample_size)
            .withColumns(true_label_cols)
            .select(*columns)
        )
        sample = sample.toArrow().sort_by(
            [("label", "ascending"), ("doc_id", "ascending")]
        )
        is_calibration = np.arange(len(sample)) % _CALIBRATION_EVERY == 1
        calibration, examples = sample.filter(is_calibration), dict.fromkeys(
            VIEWS, sample.filter(~is_calibration)
        )
        model = cls._from_examples(examples, calibration)

        positive_quota = round(
            config.handed_over
            * (sample["label"].to_numpy().sum() + 1)
            / (len(sample) + 2)
        )
        quotas = {1: positive_quota, 0: config.handed_over - positive_quota}
        labelled_ids = labels.dropna(subset="label").select("doc_id")
        for _ in range(config.rounds if len(sample) else 0):
            pseudo_labels = store(
                model._surest(features, labelled_ids, quotas, config.confidence)
            )
            labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))
            selected = having_keys(features, pseudo_labels.select("doc_id"))
            selected = (
                selected.groupBy("doc_id")
                .agg(F.max(F.struct(*VIEWS)).alias("row"))
                .select("doc_id", "row.*")
            )
            new_examples = (
                selected.join(pseudo_labels, "doc_id")
                .withColumn("weight", F.lit(config.trust))
                .select(*columns)
            )
            new_examples = new_examples.toArrow().sort_by("doc_id").cast(sample.schema)
            teachers = new_examples["teacher"].to_numpy()
            examples = {
                view: pa.concat_tables(
                    [examples[view], new_examples.filter(teachers != view)]
                )
                for view in VIEWS
            }
            model = cls._from_examples(examples, calibration)
        return model

    def _surest(
        self,
        features: DataFrame,
        labelled_ids: DataFrame,
        quotas: dict[int, int],
        threshold: float,
    ) -> DataFrame:
        """Return (doc_id, label, teacher) for each view's most confident predictions on unlabelled documents."""
        scored = store(
            self.score(features.dropna(subset="doc_id")).join(
                labelled_ids, "doc_id", "left_anti"
            )
        )

        def select_top_predictions(view: str, label: int) -> DataFrame:
            confidence = F.col(f"{view}_score") if label else 1 - F.col(f"{view}_score")
            ranked = scored.where(confidence >= threshold).orderBy(
                confidence.desc(), F.xxhash64("doc_id")
            )
            return ranked.limit(quotas[label]).selectExpr(
                "doc_id", f"{label} AS label", f"'{view}' AS teacher"
            )

        return union_all(
            select_top_predictions(view, label) for view in VIEWS for label in quotas
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Return doc_id and the probability of good quality: content_score, metadata_score and the blended score."""

        def predict_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
            logits = [
                self.views[view].logits(_build_feature_matrix(batch, view))
                for view in VIEWS
            ]
            logits.append(self.blend.logits(np.column_stack(logits)))
            yield batch["doc_id"], *(
                _sigmoid(model_logits).round(9) for model_logits in logits
            )

        score_schema = "content_score double, metadata_score double, score double"
        return map_batches(
            features,
            predict_batch,
            f"{features.select('doc_id').schema.toDDL()}, {score_schema}",
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig | None = None
) -> DataFrame:
    """Train on `docs` and `labels`, then score every row with `QualityModel.score`.

    Text is never truncated, null text is treated as empty, and null metadata is its own category. Rows with null or
    duplicate ids are scored like any other. Ties in confidence are broken by a hash of the id. Without labels every
    score is 0.5, and empty input yields no rows.
    """
    features = describe(docs)
    return QualityModel.fit(features, labels, config).score(features)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overall and per-view quality scores, and whether to keep it."""
    scored = score_quality(
        read_documents(spark, data_dir),
        read_training_labels(spark, data_dir, "quality"),
    )
    keep = (F.col("score") >= 0.5).alias("keep")
    return scored.select(
        "doc_id",
        "score",
        keep,
        "content_score",
        "metadata_score",
        is_held_out().alias("held_out"),
    )
