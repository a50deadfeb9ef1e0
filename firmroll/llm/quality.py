"""Document quality scoring with a text classifier trained on a labelled sample."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from firmroll.llm.corpus import is_held_out
from firmroll.llm.exchange import broadcast_model
from firmroll.llm.network import Network, fit_network
from firmroll.llm.random_indexing import FEATURES, WordVectors, learn_word_vectors
from firmroll.llm.words import slice_batches
from firmroll.sources.parquet import write_scratch

# Below 0.5 because dropping a good document costs more than keeping a poor one.
THRESHOLD = 0.3

# The labels of one in every FOLDS documents are held out from training.
FOLDS = 5

# The network is fitted on the driver, on a random sample of at most this many labelled rows.
MAX_LABELLED_ROWS = 50_000

_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier over their pooled features; a few megabytes for any corpus."""

    vectors: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pool(texts))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> QualityModel:
    """Train word vectors on all texts and the network on ``labels`` (``doc_id``, ``quality``).

    A fifth of the sample is reserved for temperature calibration. Labels are ignored if they are
    not 0 or 1, or if their document is held out or missing. Conflicting labels resolve to the
    minimum. If several texts share an id, the one whose serialized features sort first is used.
    Without labels, every score is 0.5.
    """
    spark = docs.sparkSession
    vectors = learn_word_vectors(docs)
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"), FOLDS)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sample = _sample_labels(
        deduped_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        max_rows,
    )
    get_vectors = broadcast_model(spark, vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vectors = get_vectors()
        for batch in slice_batches(batches):
            features = pa.array(
                [row.tobytes() for row in local_vectors.pool(batch["text"])]
            )
            yield batch.drop_columns("text").append_column("features", features)

    # Both the broadcast sample and the collected result have at most ``max_rows`` rows.
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    labelled = texts.join(F.broadcast(sample), "doc_id")
    with_features = labelled.mapInArrow(
        extract_features, "doc_id bigint, label int, features binary"
    )
    examples = with_features.groupBy(F.xxhash64("doc_id").alias("order"), "label").agg(
        F.min("features").alias("features")
    )
    table = examples.toArrow().sort_by("order")
    feature_bytes = b"".join(table["features"].to_pylist())
    features = np.frombuffer(feature_bytes, np.float32).reshape(-1, FEATURES)
    targets = table["label"].to_numpy()
    is_calibration = np.arange(1, len(targets) + 1) % _CALIBRATION_INTERVAL == 0
    network = fit_network(features[~is_calibration], targets[~is_calibration])
    return QualityModel(
        vectors, network.calibrated(features[is_calibration], targets[is_calibration])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row as a ``document`` struct with its ``score``, the probability of label 1.

    Scores depend only on the text, so identical texts score the same regardless of id. Duplicates
    are preserved, and null text is treated as empty. The struct prevents column name collisions.
    Empty input gives an empty result, and no shuffle is needed.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = get_model()
        with_texts = (
            batch.append_column("text", batch["document"].field("text").fill_null(""))
            for batch in batches
        )
        for batch in slice_batches(with_texts):
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "score": local_model.scores(batch["text"]),
                }
            )

    nested_docs = docs.select(F.struct("*").alias("document"))
    return nested_docs.mapInArrow(
        score_batches,
        StructType([*nested_docs.schema, StructField("score", DoubleType())]),
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with the same columns."""
    return (
        score_quality(docs, model)
        .filter(F.col("score") >= threshold)
        .select("document.*")
    )


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` labels with the lowest id hashes, prefiltering to limit the sort."""
    stored = write_scratch(labels, "labels")
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = stored.rows.filter(
        normalized_hash * stored.row_count <= 1.1 * max_rows + 1000
    )
    return candidates.orderBy(normalized_hash, "doc_id").limit(max_rows)
