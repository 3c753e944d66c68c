"""Text quality by logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import id_bucket, slices, table
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Words and word pairs are hashed into this many weights; the last one is the constant.
WEIGHTS = 1 << 18

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def features(text: bytes | None, known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's words and word pairs.

    Runs of letters and digits and runs of punctuation are words; case counts. Values are
    counts scaled to length 1, so long and short texts weigh alike. All pairs of equal words share
    one slot, which shows repetition of words never met before. The constant's
    slot comes last, also for empty texts. ``known`` caches the hashes of words met before.
    """
    words = _TOKEN.findall(text or b"")
    for word in set(words).difference(known):
        known[word] = _word_hash(word)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    pairs[codes[:-1] == codes[1:]] = 1 << 63
    slots = (np.concatenate([codes, pairs]) >> np.uint64(20)) % np.uint64(WEIGHTS - 1)
    slots, counts = np.unique(slots.astype(np.int64), return_counts=True)
    values = counts / max(1.0, np.sqrt(counts @ counts))
    return np.append(slots, WEIGHTS - 1), np.append(values, 1.0)


def _word_hash(word: bytes) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(word)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3, alpha: float = 0.3,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by follow-the-regularised-leader updates.

    Each example is ``(slots, values, label)``. Every slot has a step size of its own, and
    slots whose evidence stays below ``l1`` keep weight 0.
    """
    pull, spread = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def leader(slots: np.ndarray | slice) -> np.ndarray:
        z = pull[slots]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(spread[slots])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for slots, values, label in examples:
            weights = leader(slots)
            slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
            more = spread[slots] + slope * slope
            pull[slots] += slope - (np.sqrt(more) - np.sqrt(spread[slots])) / alpha * weights
            spread[slots] = more
    return leader(slice(None)).astype(np.float32)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, int] = {}
    examples = [(*features(text, known), label) for batch in batches
                for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True)]
    yield pa.RecordBatch.from_pydict({"weights": [follow_the_leader(examples).tobytes()]})


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", max_rows: int = 20_000) -> np.ndarray:
    """Fit the classifier on up to ``max_rows`` labelled documents, chosen by a hash of their id.

    The bound keeps the fit in one task at any corpus size. Labels are 0 or 1;
    other labels and null ids are ignored. Without a usable label all weights are 0.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .withColumn("_order", F.xxhash64(F.lit("quality"), "_id")).orderBy("_order", "label").limit(max_rows))
    sample = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))
              .join(F.broadcast(chosen), "_id"))
    fitted = (sample.repartition(1).sortWithinPartitions("_order", "label").select("text", "label")
              .mapInArrow(_fit, "weights binary").first())
    return np.frombuffer(fitted.weights, np.float32) if fitted else np.zeros(WEIGHTS, np.float32)


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in slices(batch, "_text"):
                margins = []
                for text in part.column("_text").to_pylist():
                    slots, values = features(text, known)
                    margins.append(weights[slots] @ values)
                    if len(known) > 1_000_000:
                        known.clear()
                scores = pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("_row"), scores], names=["_row", "quality_score"])
    return run


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to the columns ``keep`` (default: all).

    Null and empty texts get the score of a text without words. An existing column
    ``quality_score`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "quality_score"]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(text_col).cast("binary").alias("_text"))
    scored = rows.mapInArrow(_score(weights), rows.select("_row").schema.add("quality_score", "double"))
    return scored.select(*[F.col("_row").getField(c).alias(c) for c in kept], "quality_score")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    weights = learn_quality(docs, labels.where(id_bucket("doc_id", 5) != 0))
    rows = docs.select("doc_id", F.coalesce(id_bucket("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "text")
    scored = score_quality(rows, weights, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Keep the documents with a quality score of ``threshold`` or more."""
    return score_quality(docs, learn_quality(docs, labels)).where(F.col("quality_score") >= threshold).select(*docs.columns)
