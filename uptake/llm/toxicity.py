"""Toxicity scoring with a convolutional classifier, and filtering with per-language thresholds."""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from uptake.llm import convolution
from uptake.llm.arrays import iter_text_groups
from uptake.llm.corpus import materialize_temporarily, stored, text_bytes
from uptake.operators.distribution import join_lookup

SAMPLE_TEXTS_PER_LABEL = 5000
SAMPLE_BYTES_PER_LABEL = 24 * 2**20
# Number of partitions in the sample, which the driver fetches one at a time.
SAMPLE_PARTS = 12

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Minimum examples per label for a language to get its own threshold.
MIN_CALIBRATION_EXAMPLES = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A text-only classifier and a lookup table of `lang` and `threshold`."""

    network: convolution.TextCNN
    thresholds: DataFrame

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `score`, the language's `threshold` and `rejected` for each input row.

        Texts are never truncated, and nulls are scored as empty. A null or unknown language uses
        the default threshold, and a score equal to the threshold is rejected. Duplicate rows and
        rows with a null id are classified like any other. Other columns are ignored.
        """
        return self._judged(documents).select(
            "row.doc_id", "score", "threshold", "rejected"
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all input columns regardless of their names."""
        return self._judged(documents).where("NOT rejected").select("row.*")

    def _judged(self, documents: DataFrame) -> DataFrame:
        score = _score(self.network, text_bytes()).alias("score")
        scored = documents.select("doc_id", "lang", score, struct("*").alias("row"))
        return (
            join_lookup(scored, self.thresholds, "lang", "doc_id")
            .fillna({"threshold": DEFAULT_THRESHOLD})
            .withColumn("rejected", col("score") >= col("threshold"))
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_texts: int = SAMPLE_TEXTS_PER_LABEL,
    sample_bytes: int = SAMPLE_BYTES_PER_LABEL,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The network is fitted on a seeded sample of whole texts, limited per label to `sample_texts`
    texts and `sample_bytes` total bytes. Thresholds are then calibrated on all labelled documents.
    Null labels are ignored, and conflicts resolve to 1. Without toxic examples nothing is rejected.

    The corpus is read and joined once; sampling and calibration read only the labelled subset.
    """
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    valid_labels = stored(
        valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic")), "labels"
    )
    texts = documents.select("doc_id", "lang", text_bytes().alias("text"))
    with materialize_temporarily(
        join_lookup(texts, valid_labels, "doc_id", "text", "inner"), "labelled"
    ) as labelled:
        network = _fit(labelled, sample_texts, sample_bytes, seed)
        scored = labelled.select(
            "lang", "toxic", _score(network, col("text")).alias("score")
        )
        return ToxicityModel(network, stored(calibrate(scored), "thresholds"))


def calibrate(scored: DataFrame) -> DataFrame:
    """Find the `score` `threshold` with the fewest errors for each `lang` with enough examples.

    Ties go to the threshold nearest the default. Only a histogram is shuffled.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = scored.groupBy("lang", "toxic", score_bin.alias("step")).count()
    is_toxic = col("toxic") == 1
    is_misclassified = (col("step") >= col("cut")) != is_toxic

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    threshold = col("cut") / THRESHOLD_STEPS
    sort_key = struct("errors", F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    return (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(
            count_where(is_misclassified).alias("errors"),
            least(count_where(is_toxic), count_where(~is_toxic)).alias("n"),
        )
        .where(col("n") >= MIN_CALIBRATION_EXAMPLES)
        .groupBy("lang")
        .agg(min_by(threshold, sort_key).alias("threshold"))
    )


def _fit(
    labelled: DataFrame, sample_texts: int, sample_bytes: int, seed: int
) -> convolution.TextCNN:
    """Fit on a stratified sample of distinct texts and correct the intercept for sampling rates."""
    keyed = labelled.withColumn("draw", xxhash64(lit(seed), "text", "toxic"))
    sizes = stored(
        keyed.selectExpr("toxic", "draw", "length(text) AS size").distinct(), "sizes"
    )
    label_counts = dict(sizes.groupBy("toxic").count().collect())
    negatives, positives = (
        sizes.where(col("toxic") == label).orderBy("draw").limit(sample_texts)
        for label in (0, 1)
    )
    sampled_keys = (
        negatives.union(positives)
        .where(col("size") <= sample_bytes)
        .withColumn(
            "used", F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
        )
        .where(col("used") <= sample_bytes)
    )
    sample = keyed.join(broadcast(sampled_keys.select("draw")), "draw").select(
        "draw", "toxic", "text"
    )
    texts, labels = _fetch_examples(sample.dropDuplicates(["draw"]))
    network = convolution.fit(texts, labels, seed)
    if 0 < (num_toxic := labels.sum()) < len(labels):
        network.intercept += log(label_counts[1] / num_toxic) - log(
            label_counts[0] / (len(labels) - num_toxic)
        )
    return network


def _fetch_examples(sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect embedding indices and labels in `draw` order, without retaining the raw texts."""
    examples = sorted(
        (row.draw, row.toxic, *convolution.to_embedding_indices([row.text]))
        for row in sample.repartition(SAMPLE_PARTS, "toxic", "draw").toLocalIterator()
    )
    return [indices for *_, indices in examples], np.array(
        [label for _, label, _ in examples], int
    )


def _score(network: convolution.TextCNN, text: Column) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows, group in iter_text_groups(texts):
            scores[rows] = network.scores(convolution.to_embedding_indices(group))
        return pa.array(scores)

    # Mark as nondeterministic, or Spark would run the UDF once for a filter and again for the column.
    return toxicity.asNondeterministic()(text)
