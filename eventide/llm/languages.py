"""Language mixtures of documents by expectation-maximisation over n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.tables import id_bucket, slices, table, table_of
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Byte trigrams are hashed into this many slots.
SLOTS = 1 << 14
#: A further language must raise the log-likelihood by this share of the text's n-grams, besides BIC's penalty.
GAIN = 0.02

_COUNTS = pa.schema([("lang", pa.string()), ("slot", pa.int32()), ("n", pa.int64())])
_FOUND = pa.schema([("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64())), ("score", pa.float64()),
                    ("fit", pa.float64())])
_SPACED = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256)).lower()


def trigram_slots(text: bytes) -> np.ndarray:
    """Slots of the text's byte trigrams; digits, punctuation and white space count as one space."""
    data = b" " + b" ".join(text.translate(_SPACED).split()) + b" "
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.empty(0, np.int64)
    codes = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (codes * np.uint32(0x9E3779B1) >> np.uint32(18)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            counts = np.bincount(trigram_slots(text), minlength=SLOTS)
            totals[lang] = totals[lang] + counts if lang in totals else counts
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts)
        yield table_of(_COUNTS, lang=[lang] * len(slots), slot=slots, n=counts[slots])


def learn_languages(docs: DataFrame, text: str | Column = "text", lang: str | Column = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and the probability of every slot in each of them.

    All rows with a text and a language count. The result has one row of ``SLOTS`` numbers
    per slot and language, whatever the number of documents.
    """
    lang, text = (F.col(c) if isinstance(c, str) else c for c in (lang, text))
    rows = (docs.select(lang.cast("string").alias("lang"), text.cast("binary").alias("text")).dropna()
            .mapInArrow(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    counts = np.full((SLOTS, len(names)), 0.5)
    for k, name in enumerate(names):
        own = rows[rows["lang"] == name]
        counts[own["slot"].to_numpy(), k] += own["n"].to_numpy()
    return names, counts / counts.sum(axis=0)


def mixture(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Language shares that make the n-grams likeliest, and their log-likelihood.

    ``likelihood`` has a row per distinct n-gram and a column per language.
    """
    shares, total = np.full(likelihood.shape[1], 1 / likelihood.shape[1]), counts.sum()
    for _ in range(rounds):
        before, shares = shares, shares * (likelihood.T @ (counts / (likelihood @ shares))) / total
        if np.abs(shares - before).max() < 1e-3:
            break
    return shares, float(counts @ np.log(likelihood @ shares))


def select_languages(likelihood: np.ndarray, counts: np.ndarray) -> tuple[list[tuple[int, float]], float, float]:
    """The language set with the best penalised likelihood, its largest first.

    Returns ``[(language, share)]``, the confidence in the first one, and the mean
    log-likelihood per n-gram. Sets grow along the shares that all languages together give, and
    stop growing when a further language no longer pays for its penalty.
    """
    total = counts.sum()
    alone = counts @ np.log(likelihood)
    best = int(alone.argmax())
    penalty = 0.5 * np.log(total + 1) + GAIN * total
    all_shares, most = mixture(likelihood, counts)
    score = (total * all_shares[best] + 1) / (total + len(alone))
    chosen, value = [(best, 1.0)], float(alone[best])
    order = [best, *(k for k in np.argsort(-all_shares) if k != best)]
    for size in range(2, len(order) + 1):
        if most - penalty <= value:
            break
        shares, likely = mixture(likelihood[:, order[:size]], counts)
        if likely - penalty <= value:
            break
        chosen, value = sorted(zip(order[:size], shares.tolist(), strict=True), key=lambda x: -x[1]), likely
    return chosen, float(score if chosen[0][0] == best else chosen[0][1]), value / total


def _detect(names: list[str], likelihood: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                out: dict[str, list] = {f.name: [] for f in _FOUND}
                for text in part.column("_text").to_pylist():
                    found: tuple = ([], [], 0.0, None)
                    if text and names and any(map(str.isalpha, text.decode("utf-8", "replace"))):
                        counts = np.bincount(trigram_slots(text), minlength=SLOTS)
                        if len(slots := np.flatnonzero(counts)):
                            chosen, score, fit = select_languages(likelihood[slots], counts[slots].astype(float))
                            found = ([names[k] for k, _ in chosen], [s for _, s in chosen], score, fit + np.log(SLOTS))
                    for name, value in zip(out, found, strict=True):
                        out[name].append(value)
                kept = part.drop_columns(["_text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, *table_of(_FOUND, **out).columns],
                                                 names=[*kept.schema.names, *out])
    return run


def detect_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """Add each text's languages to the columns ``keep`` of its row (default: all).

    ``found.languages`` lists the chosen languages, largest share first, and ``found.shares``
    their proportions. ``found.score`` (0 to 1) is the confidence in the first one. ``found.fit`` tells
    how much likelier, in nats per n-gram, the languages make the text than noise would;
    below 0 the text resembles none of them. Null texts and texts without a letter get no
    language, score 0 and a null fit. An existing column ``found`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "found"]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(text_col).cast("binary").alias("_text"))
    schema = (rows.select("_row").schema.add("languages", T.ArrayType(T.StringType()))
              .add("shares", T.ArrayType(T.DoubleType()))
              .add("score", "double").add("fit", "double"))
    found = rows.mapInArrow(_detect(*model), schema)
    return found.select(*[F.col("_row").getField(c).alias(c) for c in kept],
                        F.struct("languages", "shares", "score", "fit").alias("found"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them.

    ``held_out`` marks the documents that the model never saw with their language;
    they measure its accuracy. ``und`` stands for texts without a letter.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_bucket("doc_id", 4) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = detect_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model,
                             keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", F.coalesce(F.get("found.languages", F.lit(0)), F.lit("und")).alias("lang_pred"),
                        "found.score", "found.languages", "found.shares", "found.fit")


def written_in_known_language(docs: DataFrame, learned_from: DataFrame | None = None) -> DataFrame:
    """Keep the documents whose text fits a language better than noise does.

    The languages are learned from the ``lang`` column of ``learned_from`` (default: ``docs``).
    If no row has a language, every text with a letter stays.
    """
    model = learn_languages(docs if learned_from is None else learned_from)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = detect_languages(docs, model)
    return found.where("found.fit > 0").select(*docs.columns)
