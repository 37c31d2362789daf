"""Toxicity severity scoring using ordinal regression on word counts.

Features are counts of lowercased words and their stems, so a few examples generalise to all
inflections. Word weights are non-negative, so friendly words cannot offset an insult. Only text
length lowers a score, correcting for the chance matches expected in a non-toxic text of that length.
The model is fitted on the driver from a bounded sample, and only its few non-zero weights are
broadcast. Every text is scored in full, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from netlapse.llm.arrays import Ragged, find, split_batches_by_bytes, hash_spans
from netlapse.llm.corpus import balanced_sample, map_batches, select_utf8_texts
from netlapse.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from netlapse.llm.shingles import distinct_per_row, find_byte_runs
from netlapse.operators.joins import broadcast_if_small
from netlapse.sources.scratch import materialize, step

STEM_BYTES = (5, 7)

# A term is offensive if one occurrence raises the log-odds of toxicity by at least this much.
# Counting weaker terms would make the second fit treat everyday words as insults.
_OFFENDING_WEIGHT = 1.0

_FEATURES_PER_LENGTH_UNIT = 1000
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TrainingSettings:
    """Size limits and regularisation settings for training.

    Attributes:
        max_documents: maximum number of labelled documents to sample, roughly balanced by label.
        max_text_bytes: longer texts are excluded from sampling, to bound the sample's size.
        max_features: maximum number of candidate words and stems.
        penalty: L1 regularisation strength. Higher values select fewer features.
    """

    max_documents: int = 4000
    max_text_bytes: int = 2**14
    max_features: int = 4096
    penalty: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ordinal regression with its feature hashes and grades, both sorted ascending."""

    features: np.ndarray
    regression: OrdinalModel
    grades: np.ndarray


def train_on_grades(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on a table of `doc_id` and integer `grade`, where 0 or less is non-toxic.

    Labels with a null or no matching document are ignored, and a document with several labels gets
    the highest. If the training data has one grade, the model always predicts it; if none, 0.
    """
    text_features, grades = _sample_training_data(documents, labels, settings)
    return _fit(
        text_features,
        grades,
        _select_candidate_features(text_features, grades > 0, settings),
        settings,
    )


def train_on_flags(
    documents: DataFrame,
    labels: DataFrame,
    levels: int = 3,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train like `train_on_grades`, but from binary `toxic` labels.

    An initial fit identifies the offensive terms. The toxic documents are then graded from 1 to
    `levels` by quantiles of their offensive term counts.
    """
    binary_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("grade"))
    text_features, grades = _sample_training_data(documents, binary_labels, settings)
    is_toxic = grades > 0
    binary_model = _fit(
        text_features,
        grades,
        _select_candidate_features(text_features, is_toxic, settings),
        settings,
    )
    offensive_terms = binary_model.features[
        binary_model.regression.weights[:-1] >= _OFFENDING_WEIGHT
    ]
    if is_toxic.any():
        term_counts = text_features.sums(
            find(offensive_terms, text_features.values)[0]
        )[is_toxic]
        grades[is_toxic] += np.searchsorted(
            np.quantile(term_counts, np.arange(1, levels) / levels), term_counts
        )
    return _fit(text_features, grades, offensive_terms, settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `toxic`, `p_toxic`, `grade` and `expected_severity` per row, regardless of id.

    `p_toxic` is the probability of a grade above 0, `grade` is the median grade, and `toxic` is true
    if that median is above 0. Null and empty texts score like any text without an offensive term.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        model = broadcast_model.value
        exceedance = model.regression.exceedance(
            _counts(_extract_features(batch["text"]), model.features)
        )
        probabilities = -np.diff(exceedance, axis=1, prepend=1, append=0)
        grade = model.grades[(exceedance >= 0.5).sum(axis=1)]
        return {
            "doc_id": batch["doc_id"],
            "toxic": grade > 0,
            "p_toxic": (probabilities @ (model.grades > 0)).clip(0, 1),
            "grade": grade,
            "expected_severity": probabilities @ model.grades,
        }

    schema = "doc_id long, toxic boolean, p_toxic double, grade long, expected_severity double"
    return map_batches(select_utf8_texts(documents), score_batch, schema)


def _extract_features(column: pa.Array) -> Ragged:
    """Hash each text's words (alphanumeric runs) and their stems, keeping duplicates."""
    cleaned = pc.replace_substring_regex(column, r"[^\x00-\x7F\pL\pM\pN]", " ")
    texts = Ragged.of(pc.utf8_lower(cleaned))
    starts, ends = find_byte_runs(texts, _IS_WORD_BYTE.take(texts.values))
    words = hash_spans(texts.values, starts.values, ends)
    stems = [
        hash_spans(texts.values, starts.values, np.minimum(ends, starts.values + size))
        + size
        for size in STEM_BYTES
    ]
    return Ragged(
        np.column_stack([words, *stems]).ravel(), (1 + len(stems)) * starts.offsets
    )


def _counts(text_features: Ragged, features: np.ndarray) -> SparseRows:
    """Build a sparse document-term count matrix whose last column is the negated, scaled length."""
    found, columns = find(features, text_features.values)
    n_columns = len(features) + 1
    flat_indices = text_features.row_at(np.flatnonzero(found)) * n_columns + columns
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    flat_indices = np.append(
        flat_indices, np.arange(len(text_features)) * n_columns + len(features)
    )
    values = np.append(counts, -text_features.lengths / _FEATURES_PER_LENGTH_UNIT)
    return SparseRows(
        (len(text_features), n_columns), *np.divmod(flat_indices, n_columns), values
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> tuple[Ragged, np.ndarray]:
    """Return the features and grades of a balanced sample. Sampling shuffles ids, not texts."""
    texts_df = select_utf8_texts(documents).where(
        octet_length("text") <= settings.max_text_bytes
    )
    grades_df = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(col("grade").cast("long")).alias("grade")
    )
    with step():
        matched_labels = materialize(
            grades_df.join(texts_df.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = materialize(
            balanced_sample(matched_labels, "grade", settings.max_documents)
        )
        sample = texts_df.join(broadcast_if_small(sampled_labels), "doc_id").groupBy(
            "doc_id", "grade"
        )
        sample = sample.agg(F.max("text").alias("text")).toArrow().sort_by("doc_id")
    batches = split_batches_by_bytes(sample.to_batches(), "text")
    feature_chunks = pa.chunked_array(
        [_extract_features(batch["text"]).to_binary() for batch in batches], pa.binary()
    )
    return Ragged.of(feature_chunks, np.uint64), sample["grade"].to_numpy().copy()


def _select_candidate_features(
    text_features: Ragged, is_toxic: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Select features significantly more common in toxic documents, by a two-proportion z-test."""
    feature_sets = distinct_per_row(text_features)
    toxic_mask = np.repeat(is_toxic, feature_sets.lengths)
    features, toxic_counts = np.unique(
        feature_sets.values[toxic_mask], return_counts=True
    )
    clean_counts = np.bincount(
        find(features, feature_sets.values[~toxic_mask])[1], minlength=len(features)
    )
    toxic_fraction = toxic_mask.mean() if len(toxic_mask) else 0
    expected_counts = (toxic_counts + clean_counts) * toxic_fraction
    z_scores = (toxic_counts - expected_counts) / np.sqrt(
        expected_counts * (1 - toxic_fraction) + 1
    )
    top_indices = np.argsort(-z_scores, kind="stable")[: settings.max_features]
    return np.sort(features[top_indices[z_scores[top_indices] >= 2]])


def _fit(
    text_features: Ragged,
    grades: np.ndarray,
    features: np.ndarray,
    settings: TrainingSettings,
) -> ToxicityModel:
    unique_grades, ranks = np.unique(grades, return_inverse=True)
    fitted = fit_ordinal(_counts(text_features, features), ranks, settings.penalty)
    is_selected = fitted.weights[:-1] > 0
    regression = OrdinalModel(
        fitted.weights[np.append(is_selected, True)], fitted.thresholds
    )
    return ToxicityModel(
        features[is_selected],
        regression,
        unique_grades if len(unique_grades) else np.zeros(1, np.int64),
    )
