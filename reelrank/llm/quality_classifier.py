"""Score document quality with boosted trees trained on document statistics.

Training and scoring both take the output of ``statistics.document_statistics``, so the corpus is read only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col

from reelrank.llm.boosting import BoostingSettings, Forest, fit_forest
from reelrank.llm.frames import bounded_sample
from reelrank.llm.statistics import RATIOS, ratio
from reelrank.operators.skew import lookup_join
from reelrank.session import stage

MAX_TRAINING_ROWS = 100_000
SIZE_COLUMNS = ("n_words", "n_lines")


def train_classifier(
    stats_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train on at most ``max_rows`` documents that have a ``quality`` label of 0 or 1 in ``labels_df``.

    Other label values and null ids are ignored, and multiple labels for one document are averaged.
    If there are no labelled documents, the model scores every document 0.5.
    """
    targets_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    labelled_df = stage(
        lookup_join(
            stats_df.select("doc_id", _build_feature_vector().alias("features")),
            targets_df,
            "doc_id",
        )
    )
    sample = bounded_sample(labelled_df, max_rows, "doc_id").toArrow()
    return fit_forest(
        _matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
        settings,
    )


def score_quality(stats_df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, which is 1 when ``score >= 0.5``.

    Every row is scored using only its count columns, so null and empty texts get the same score.
    """

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_matrix(features)))

    scored_df = stats_df.withColumn("score", score(_build_feature_vector()))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _build_feature_vector() -> Column:
    return array(
        *(col(name).cast("double") for name in SIZE_COLUMNS), *map(ratio, RATIOS)
    )


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(SIZE_COLUMNS) + len(RATIOS))
