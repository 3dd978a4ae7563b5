"""Grade document quality with an ordinal regression model trained on rated documents.

A linear model over hashed text features produces a score, and ordered thresholds convert it to a probability
for each grade. These yield the expected grade, used for ranking, and the probability of reaching a given
grade, used for filtering.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    lit,
    sqrt,
    xxhash64,
)

from pacemark.llm.ordinal import fit_cumulative_link
from pacemark.llm.text_features import (
    BUCKET_BITS,
    SparseFeatures,
    extract_hashed_features,
)
from pacemark.llm.workers import map_batches, map_texts, text_slices, sanitized_text
from pacemark.sources.files import stash

# Feature selection threshold: the minimum association with any grade, in standard deviations.
_MIN_FEATURE_SCORE = 3.0

# Added to a feature's sum of squares so that one or two occurrences are not significant.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them, and ``weights`` for hash ``buckets``."""

    grades: list[int]
    thresholds: list[float]
    buckets: np.ndarray
    weights: np.ndarray

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``expected_grade``, ``tail_probability`` of ``min_grade`` or better, and
        a ``keep`` flag that is true when that probability is at least ``min_probability``.

        Texts are not truncated. A null or blank text gets the lowest grade with probability 1. A model trained on
        no ratings returns nulls and keeps every row. Duplicate rows and null ids are preserved, and empty input
        produces no rows.
        """
        score = col("score")
        tail_probability = self._tail(score, min_grade)
        expected_grade = lit(self.grades[0] if self.grades else None).cast("double")
        for previous_grade, grade in zip(self.grades, self.grades[1:]):
            expected_grade += (grade - previous_grade) * self._tail(score, grade)
        return docs.select(
            "doc_id", map_texts(docs, self.scores, "double").alias("score")
        ).select(
            "doc_id",
            expected_grade.alias("expected_grade"),
            tail_probability.alias("tail_probability"),
            _meets_threshold(tail_probability, min_probability).alias("keep"),
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``grade`` would keep, preserving all columns and avoiding a shuffle."""
        return docs.filter(
            _meets_threshold(
                self._tail(map_texts(docs, self.scores, "double"), min_grade),
                min_probability,
            )
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's linear score, on the same scale as the thresholds."""
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[self.buckets] = self.weights
        rows, buckets, values = extract_hashed_features(texts)
        scores = np.bincount(rows, values * weights[buckets], len(texts))
        return pa.array(
            np.where(np.bincount(rows, minlength=len(texts)) > 0, scores, -np.inf)
        )

    def _tail(self, score: Column, min_grade: int) -> Column:
        num_lower_grades = sum(grade < min_grade for grade in self.grades)
        if not self.grades:
            return lit(None).cast("double")
        if num_lower_grades in (0, len(self.grades)):
            return lit(float(num_lower_grades == 0))
        return 1 / (1 + exp(self.thresholds[num_lower_grades - 1] - score))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 20_000,
    max_features: int = 20_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model to ``ratings``, which assign an integer ``grade`` to a ``doc_id`` in ``docs``; higher is better.

    Training uses at most ``max_ratings`` ratings, sampled by hash. Spark scores each feature's association with the
    grades, and only the top ``max_features`` are collected. Higher-scoring features are regularized less by the
    ridge ``penalty``, so that a few highly predictive words can outweigh a long text.

    Ratings with a null or an unknown ``doc_id`` are ignored. Exact duplicates count once, but different grades for
    the same document all count. If rows share an id, the lexicographically smallest text is used. If there is only
    one distinct grade, the model always predicts it.
    """
    texts = docs.select("doc_id", sanitized_text())
    sampled_ratings = stash(
        ratings.selectExpr("doc_id", "int(grade)")
        .dropna()
        .join(texts.select("doc_id"), "doc_id", "semi")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_ratings)
        .selectExpr("*", "row_number() OVER (ORDER BY doc_id, grade) - 1 AS row")
    )
    grades, levels = np.unique(
        sampled_ratings.toArrow().sort_by("row")["grade"].to_numpy(),
        return_inverse=True,
    )
    if len(grades) < 2:
        return QualityModel(grades.tolist(), [], np.empty(0, np.int64), np.empty(0))

    # The two broadcast tables are bounded by ``max_ratings`` and ``max_features``.
    rated_texts = (
        texts.join(broadcast(sampled_ratings), "doc_id")
        .groupBy("row")
        .agg(F.min("text").alias("text"))
    )
    entries = stash(_extract_feature_entries(rated_texts, levels))
    top_features = (
        _score_features(entries, levels)
        .orderBy(desc("evidence"), "bucket")
        .limit(max_features)
    )
    top_features = top_features.toArrow().sort_by("bucket")
    buckets = top_features["bucket"].to_numpy()
    scales = (top_features["evidence"].to_numpy() / _MIN_FEATURE_SCORE) ** 2
    weights, thresholds = fit_cumulative_link(
        _build_training_matrix(entries, buckets, scales), len(buckets), levels, penalty
    )
    return QualityModel(grades.tolist(), thresholds.tolist(), buckets, weights * scales)


def _build_training_matrix(
    entries: DataFrame, buckets: np.ndarray, scales: np.ndarray
) -> SparseFeatures:
    """Collect the entries for ``buckets``, indexing and scaling them in Spark so the driver holds only one copy."""
    lookup = pa.table(
        {
            "bucket": buckets,
            "column": np.arange(len(buckets), dtype=np.int32),
            "scale": scales,
        }
    )
    selected = entries.join(
        broadcast(entries.sparkSession.createDataFrame(lookup)), "bucket"
    )
    matrix = (
        selected.selectExpr("row", "column", "float(value * scale)")
        .orderBy("row", "column")
        .toArrow()
    )
    return SparseFeatures(*(column.to_numpy() for column in matrix.columns))


def _extract_feature_entries(rated_texts: DataFrame, levels: np.ndarray) -> DataFrame:
    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                text_indices, buckets, values = extract_hashed_features(
                    batch["text"][chunk]
                )
                rows = batch["row"][chunk].to_numpy()[text_indices]
                columns = [
                    rows,
                    levels[rows].astype(np.int32),
                    buckets.astype(np.int32),
                    values.astype(np.float32),
                ]
                yield pa.record_batch(columns, ["row", "level", "bucket", "value"])

    return map_batches(
        rated_texts, extract_entries, "row int, level int, bucket int, value float"
    )


def _score_features(entries: DataFrame, levels: np.ndarray) -> DataFrame:
    """Return each significant ``bucket`` with its maximum one-vs-rest score statistic across levels."""
    centered_sum_squares = (
        F.sum(col("value") ** 2) - F.sum("value") ** 2 / len(levels) + _SMOOTHING
    )
    statistics = []
    for level, prior in enumerate((np.bincount(levels) / len(levels)).tolist()):
        residual_sum = F.sum(
            col("value") * ((col("level") == level).cast("double") - prior)
        )
        statistics.append(
            F.abs(residual_sum)
            / sqrt(
                greatest(centered_sum_squares, lit(_SMOOTHING)) * prior * (1 - prior)
            )
        )
    # Round so that the result does not depend on floating-point summation order.
    max_statistic = F.round(greatest(*statistics), 3).alias("evidence")
    return (
        entries.groupBy("bucket")
        .agg(max_statistic)
        .filter(col("evidence") >= _MIN_FEATURE_SCORE)
    )


def _meets_threshold(probability: Column, min_probability: float) -> Column:
    return coalesce(probability >= min_probability, lit(True))
