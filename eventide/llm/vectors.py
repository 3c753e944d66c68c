"""Near-duplicate vectors by spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import stored, table, table_of
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Vectors that the cells' centres are fitted on, over all labels.
SAMPLE = 20_000
#: Sampled vectors for each centre, and vectors in a block that one task multiplies with another.
PER_CENTRE, BLOCK = 500, 4096

_CENTRES = pa.schema([("label", pa.string()), ("width", pa.int32()), ("centre", pa.binary())])
_MEMBERS = pa.schema([("_cell", pa.int64()), ("_id", pa.int64()), ("home", pa.bool_()), ("copies", pa.int64()),
                      ("vector", pa.binary())])
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def _unit(vectors: list[list[float]]) -> np.ndarray:
    """Rows of length 1 in double precision; scaling first keeps very large and small values finite."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_means(rows: np.ndarray, centres: int, rounds: int = 10) -> np.ndarray:
    """Unit centres that maximise the cosine of each row to its nearest one.

    Centres start at evenly spaced rows; one that loses all its rows stays where it is.
    """
    means = rows[np.linspace(0, len(rows) - 1, centres).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ means.T).argmax(axis=1)
        sums = np.zeros_like(means)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        means = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), means)
    return means


def _fit(key: tuple, rows: pa.Table) -> pa.Table:
    unit = _unit(rows.column("vector").to_pylist())
    means = spherical_means(unit, math.ceil(len(unit) / PER_CENTRE))
    return pa.Table.from_batches([table_of(_CENTRES, label=[key[0].as_py()] * len(means), width=[unit.shape[1]] * len(means),
                                           centre=[m.tobytes() for m in means])])


def _assign(centres: dict[tuple[str, int], tuple[int, np.ndarray]], least: float):
    """Send each vector to its nearest centre's cell, and to every cell that may hold a partner.

    A partner lies within ``reach``. If it is nearer to another centre than to this
    vector's own, this vector lies within ``reach`` of the plane halfway between the two centres.
    """
    reach = math.sqrt(2 - 2 * least) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("width").to_pylist(), strict=True))
            for key in set(keys):
                part = batch.take(pa.array([i for i, k in enumerate(keys) if k == key]))
                unit = _unit(part.column("vector").to_pylist())
                first, means = centres.get(key, (-1 - hash_of(key), np.zeros((1, key[1]))))
                near = unit @ means.T
                home = near.argmax(axis=1)
                gap = np.linalg.norm(means[:, None] - means[None], axis=2)
                row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * gap[home])
                yield table_of(_MEMBERS, _cell=first + cell, _id=part.column("_id").take(pa.array(row)), home=home[row] == cell,
                               copies=part.column("copies").take(pa.array(row)), vector=[unit[i].tobytes() for i in row])
    return run


def hash_of(key: tuple[str, int]) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(repr(key)) >> 2


def _compare(least: float):
    """Links between two blocks of a cell, or within one.

    ``links`` counts, for a vector in its own cell, the vectors linked with it. Of the
    links themselves only a spanning forest is returned, enough to connect what they connect.
    """
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        ids, home, copies = (rows.column(c).to_numpy() for c in ("_id", "home", "copies"))
        unit = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(ids), -1)
        left, right = (np.flatnonzero(rows.column("_block").to_numpy() == key[i].as_py()) for i in (1, 2))
        near = unit[left] @ unit[right].T >= least
        same = key[1].as_py() == key[2].as_py()
        if same:
            np.fill_diagonal(near, False)
        counts = np.zeros(len(ids), np.int64)
        counts[left] += near @ copies[right]
        if not same:
            counts[right] += near.T @ copies[left]
        a, b = [ids[home]], [ids[home]]
        waiting = near.any(axis=1)
        free = np.ones(len(right), bool)
        while waiting.any():
            edge = [int(waiting.argmax())]
            waiting[edge[0]] = False
            while edge:
                i = edge.pop()
                new = np.flatnonzero(near[i] & free)
                free[new] = False
                a.append(np.full(len(new), ids[left[i]]))
                b.append(ids[right[new]])
                for j in new:
                    more = np.flatnonzero(near[:, j] & waiting)
                    waiting[more] = False
                    a.append(np.full(len(more), ids[right[j]]))
                    b.append(ids[left[more]])
                    edge += more.tolist()
        a, b = np.concatenate(a), np.concatenate(b)
        links = np.concatenate([counts[home], np.zeros(len(a) - home.sum(), np.int64)])
        return pa.Table.from_batches([table_of(_FOUND, a=a, b=b, links=links)])
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more, and keep one of each group.

    Equal vectors count as one with copies. Centres from spherical k-means on a sample
    of ``SAMPLE`` vectors cut each label into cells; the sample affects only the speed, as a
    vector also visits every cell that could hold a partner. Cells are compared
    in blocks, in double precision, so all links are found, and none is guessed.

    Returns a row per input row: ``id_col``, ``n_links`` (other vectors linked with it),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept``. A vector
    that is null, empty or zero, holds a null or non-finite number or has a null label is linked with
    nothing, as are vectors of different lengths.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("_id").isNotNull()
    rows = rows.select("_id", F.when(valid, F.col("label")).alias("label"), F.when(valid, F.col("vector")).alias("vector"))
    distinct = stored(rows.dropna().groupBy("label", "vector").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("width", F.size("vector")), "vectors")

    sample = distinct.orderBy(F.xxhash64("_id")).limit(SAMPLE).select("label", "width", "vector")
    centres: dict[tuple[str, int], list[bytes]] = {}
    for row in sample.groupBy("label", "width").applyInArrow(_fit, "label string, width int, centre binary").collect():
        centres.setdefault((row.label, row.width), []).append(row.centre)
    known = {key: (hash_of(key), np.frombuffer(b"".join(own)).reshape(len(own), -1)) for key, own in centres.items()}

    members = stored(distinct.mapInArrow(_assign(known, least), "_cell long, _id long, home boolean, copies long, vector binary"),
                     "cells")
    blocks = members.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    dealt = (members.join(blocks, "_cell").withColumn("_block", F.pmod(F.xxhash64("_id"), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("_low", F.least("_block", "_other")).withColumn("_high", F.greatest("_block", "_other")))
    found = stored(dealt.groupBy("_cell", "_low", "_high").applyInArrow(_compare(least), "a long, b long, links long"), "links")
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))

    whole = (distinct.join(groups, F.col("_id") == F.col("node")).join(counts, F.col("_id") == F.col("a"))
             .select(F.col("label"), F.col("vector"), "component", (F.col("links") + F.col("copies") - 1).alias("links")))
    out = rows.join(whole, ["label", "vector"], "left").select(
        F.col("_id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, with their links at cosine 0.93 within a label."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
