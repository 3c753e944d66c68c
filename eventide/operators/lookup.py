"""Side inputs: attaching a small data set to every row, and substring lookups.

A side input is shipped to the tasks only after its size has been measured against a limit.
Within it, a search structure makes each lookup logarithmic in the side's size
(:mod:`eventide.operators.search`). Above it, the substring lookup switches to a partitioned
q-gram join and the nearest-point search to an exact tile join. A list attached to every row is one row
itself, so it is broadcast at any size that a row can have.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.search import KM_PER_DEGREE, Points, Substrings
from eventide.workers import ship_by_value

ship_by_value(__name__)

# Default ceiling for a side file that is indexed and shipped to every task, in bytes of text.
BROADCAST_LIMIT_BYTES = 4 << 20
# Grams used to pair probes with candidate lines when the side file is too large to broadcast.
GRAM = 3


def side_size(side: DataFrame, text: Column) -> tuple[int, int]:
    """(rows, bytes of text) of a side input, computed by one small aggregate."""
    row = side.agg(F.count(F.lit(1)).alias("n"),
                   F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def attach_sorted_list(rows: DataFrame, side: DataFrame, value: str, out: str) -> DataFrame:
    """Add to every row the side's ``value``s, ascending, rendered as ``[1, 2, 3]``.

    The list is built once by one aggregate and joined as a single broadcast row,
    so the row count is unchanged and no row of ``rows`` moves.
    """
    listed = side.agg(F.concat(
        F.lit("["),
        F.coalesce(F.array_join(F.sort_array(F.collect_list(F.col(value))).cast("array<string>"), ", "),
                   F.lit("")),
        F.lit("]")).alias(out))
    return rows.join(F.broadcast(listed), how="cross")


def contained_probes(probes: DataFrame, lines: DataFrame, probe: str = "probe", line: str = "line",
                     limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Distinct ``probe`` values that occur as a literal substring of some ``line``.

    Probes are deduplicated first. A side file within ``limit_bytes`` is sorted into a suffix
    array, shipped to every task and searched by bisection; a larger one is joined
    through q-grams instead (see :func:`_gram_join`). Matching is byte-exact on
    UTF-8, which is exact code-point substring matching. Null probes and lines match nothing.
    """
    distinct = probes.select(F.col(probe).alias("_probe")).distinct()
    side = lines.select(F.col(line).alias("_line"))
    _, size = side_size(side, F.col("_line"))
    if size <= limit_bytes:
        held = side.dropna().distinct().select(F.col("_line").cast("binary")).toArrow()
        hits = distinct.dropna().mapInArrow(_held(Substrings(held.column(0).to_pylist())), "_probe string")
    else:
        hits = _gram_join(distinct, side)
    return hits.select(F.col("_probe").alias(probe))


def _held(lines: Substrings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([p.encode() in lines for p in batch.column(0).to_pylist()], pa.bool_()))
    return run


def _grams(text: str, n: Column):
    """Distinct substrings of ``GRAM`` code points of the column ``text``."""
    return F.array_distinct(F.filter(F.transform(
        F.sequence(F.lit(1), F.greatest(n - GRAM + 1, F.lit(0))),
        lambda i: F.substring(text, i, GRAM)), lambda g: F.length(g) == GRAM))


def _gram_join(probes: DataFrame, side: DataFrame) -> DataFrame:
    """Exact containment without a broadcast.

    A probe of at least ``GRAM`` code points can only occur in lines containing every
    gram of it, so each probe is paired only with the lines holding its rarest gram
    (gram frequencies come from one aggregate over the lines), and the candidates
    are checked with ``contains``. Choosing the rarest gram keeps a common gram from
    pairing a probe with most of the file. Shorter probes are matched against the
    distinct short substrings of all lines, a set bounded by the alphabet.
    """
    n = F.length("_line")
    grams = side.select("_line", F.explode(_grams("_line", n)).alias("_gram"))
    frequency = grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_lines"))
    long_probes = probes.filter(F.length("_probe") >= GRAM)
    probe_grams = long_probes.select("_probe", F.explode(_grams("_probe", F.length("_probe"))).alias("_gram"))
    rarest = (probe_grams.join(frequency, "_gram", "left")
              .groupBy("_probe")
              .agg(F.min_by("_gram", F.coalesce(F.col("_lines"), F.lit(0))).alias("_gram"),
                   F.min(F.coalesce(F.col("_lines"), F.lit(0))).alias("_lines"))
              .filter(F.col("_lines") > 0))
    long_hits = (rarest.join(grams, "_gram")
                 .filter(F.col("_line").contains(F.col("_probe")))
                 .select("_probe").distinct())

    def substrings_of_length(k: int):
        return F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(0))),
                           lambda i: F.substring("_line", i, k))

    short = side.select(F.explode(F.array_distinct(F.flatten(F.array(*[
        substrings_of_length(k) for k in range(1, GRAM)])))).alias("_probe"))
    empty = side.limit(1).select(F.lit("").alias("_probe"))
    short_subs = short.filter(F.length("_probe") > 0).union(empty).distinct()
    short_hits = probes.filter(F.length("_probe") < GRAM).join(short_subs, "_probe", "left_semi")
    return long_hits.union(short_hits)


def _planar_km(p_lon, p_lat, l_lon, l_lat):
    """Distance from event point P to point L, scaled at P's latitude; differences in float."""
    dlat = (p_lat - l_lat).cast("double")
    dlon = (p_lon - l_lon).cast("double")
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + F.pow(dlon * F.cos(F.radians(p_lat.cast("double"))), 2))


def nearest_point(df: DataFrame, lon: Column, lat: Column, points: DataFrame,
                  id_col: str = "landmark_id", limit_bytes: int = 16 << 20,
                  key: str | None = None) -> DataFrame:
    """Add ``nearest_id`` and ``nearest_km``: the closest of ``points`` (id, lon, lat)
    to each row's point by the planar distance scaled at the row's latitude; the
    smaller id wins ties.

    Within ``limit_bytes`` the points are shipped to every task as a search tree, so a row
    meets only the few points around it and no row is shuffled. Beyond it, a tile join finds the nearest
    point exactly (:func:`_nearest_by_tiles`); that path needs ``key``, a column
    unique per row. Points without an id or a place are passed over. Both columns are null for rows
    without a place, and where there are no points.
    """
    rows, _ = side_size(points, F.lit(""))
    if rows * 24 > limit_bytes:
        if key is None:
            raise ValueError("a unique key column is needed to search a large point set")
        return _nearest_by_tiles(df, key, lon, lat, points, id_col)
    placed = points.select(F.col(id_col).cast("int"), F.col("lon").cast("float"), F.col("lat").cast("float")).dropna().toArrow()
    tree = Points(*(column.to_numpy() for column in placed.columns))
    p_lat = lat.cast("float")
    asked = df.select(F.struct(*df.columns).alias("_row"), lon.cast("float").alias("_x"), p_lat.alias("_y"),
                      F.cos(F.radians(p_lat.cast("double"))).alias("_narrowing"))
    out = asked.select("_row").schema.add("nearest_id", "integer").add("nearest_km", "double")
    return asked.mapInArrow(_nearest(tree), out).select("_row.*", "nearest_id", "nearest_km")


def _nearest(tree: Points):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, km = tree.nearest(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("_x", "_y", "_narrowing")))
            none = km == float("inf")
            ids[none] = 0
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(ids.astype("int32"), mask=none), pa.array(km, mask=none)],
                                             names=["_row", "nearest_id", "nearest_km"])
    return run


# Side of the finest tile, in degrees, for the tile search.
FINEST_TILE_DEG = 0.005


def _nearest_by_tiles(df: DataFrame, key: str, lon: Column, lat: Column, points: DataFrame,
                      id_col: str) -> DataFrame:
    """Exact nearest point without a broadcast.

    Points are copied to the 3x3 block of tiles around their own tile and
    equi-joined with the rows on the tile. A row's best candidate is final when it is
    closer than anything outside the block can be (110.25 km per tile side, scaled
    by the cosine of the row's latitude when that is below one). Unsettled rows move
    to tiles four times larger; the last level's tile spans every coordinate, so
    every row settles there.
    """
    rows = df.select(key, lon.cast("float").alias("_lon"), lat.cast("float").alias("_lat"))
    pts = points.select(F.col(id_col).cast("int").alias("_id"), F.col("lon").cast("float").alias("_plon"),
                        F.col("lat").cast("float").alias("_plat"))
    box = rows.agg(F.min("_lon"), F.max("_lon"), F.min("_lat"), F.max("_lat")).first()
    pbox = pts.agg(F.min("_plon"), F.max("_plon"), F.min("_plat"), F.max("_plat")).first()
    spans = [abs(float(b) - float(a)) for a, b in
             ((min(box[0], pbox[0]), max(box[1], pbox[1])), (min(box[2], pbox[2]), max(box[3], pbox[3])))]
    extent = max(spans + [FINEST_TILE_DEG])
    sizes, size = [], FINEST_TILE_DEG
    while size < extent:
        sizes.append(size)
        size *= 4
    sizes.append(size * 2)
    block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    settled, pending = [], rows
    for level, s in enumerate(sizes):
        last = level == len(sizes) - 1
        tiled_rows = pending.select("*", F.floor(F.col("_lon") / s).alias("_tx"),
                                    F.floor(F.col("_lat") / s).alias("_ty"))
        tiled_pts = (pts.select("*", F.explode(block).alias("_o"))
                     .select("_id", "_plon", "_plat",
                             (F.floor(F.col("_plon") / s) + F.col("_o.dx")).alias("_tx"),
                             (F.floor(F.col("_plat") / s) + F.col("_o.dy")).alias("_ty")))
        pairs = tiled_rows.join(tiled_pts, ["_tx", "_ty"]).select(
            key, "_lat", F.struct(_planar_km(F.col("_lon"), F.col("_lat"), F.col("_plon"), F.col("_plat"))
                                  .alias("d"), F.col("_id").alias("id")).alias("_c"))
        best = pairs.groupBy(key, "_lat").agg(F.min("_c").alias("_b"))
        reach = F.lit(110.25 * s) * F.least(F.lit(1.0), F.cos(F.radians(F.col("_lat").cast("double"))))
        done = best.filter(F.lit(last) | (F.col("_b.d") < reach)).select(key, "_b").checkpoint()
        settled.append(done)
        if last:
            break
        pending = pending.join(done.select(key), key, "left_anti")
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return (df.join(found, key, "left")
            .withColumn("nearest_id", F.col("_b.id"))
            .withColumn("nearest_km", F.col("_b.d"))
            .drop("_b"))
