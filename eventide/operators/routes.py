"""Grid cells on the straight path of a trip.

The walk is a sequential state machine per trip, which Spark's built-in
expressions cannot express without quadratic array building, so it runs as an
Arrow-batched ``mapInPandas`` step, vectorised across the trips of a batch with
numpy. Trips are first reduced to distinct endpoint pairs with a trip count, so
popular routes are walked once, and the cells are summed per batch before the
shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.geo import AREA, Grid, cell_x, cell_y
from eventide.workers import ship_by_value

# Executors receive this module's code with the task, so they need no installed copy.
ship_by_value(__name__)

WALK_OUTPUT = "cell_id int, trips long"


def walk_cells(x0, y0, x1, y1, compat: bool = False, columns: int = 250):
    """Walk from (x0, y0) to (x1, y1) for arrays of trips with ``x0 <= x1``.

    Returns ``(trip_index, cell_id)`` arrays of every cell visited, start included.
    Step rule: ``t = (x - x0 + 0.5)*slope + y0 - y``, minus 0.5 for a positive slope
    and plus 0.5 otherwise; ``|t| < 0.05`` moves diagonally, otherwise a positive
    slope moves east when ``t < 0`` (else north-to-south, y+1) and any other slope
    moves east when ``t > 0`` (else y-1). The walk stops at the end cell or after
    ``(x1-x0) + |y1-y0|`` steps. ``compat`` keeps the original code's diagonal for
    non-positive slopes, which moves two columns.
    """
    x0 = np.asarray(x0, dtype=np.int64)
    y0 = np.asarray(y0, dtype=np.int64)
    x1 = np.asarray(x1, dtype=np.int64)
    y1 = np.asarray(y1, dtype=np.int64)
    n = len(x0)
    dy = y1 - y0
    slope = dy / ((x1 - x0) + 1e-8)
    cap = (x1 - x0) + np.abs(dy)
    x, y = x0.copy(), y0.copy()
    steps = np.zeros(n, dtype=np.int64)
    trip_parts = [np.arange(n)]
    cell_parts = [x + columns * y]
    active = np.nonzero(((x < x1) | (y != y1)) & (cap > 0))[0]
    while active.size:
        xi, yi, s = x[active], y[active], slope[active]
        t = (xi - x0[active] + 0.5) * s + y0[active] - yi
        t = np.where(s > 0, t - 0.5, t + 0.5)
        diag = np.abs(t) < 0.05
        pos = s > 0
        east = np.where(pos, t < 0, t > 0)
        nx = xi + np.where(diag | east, 1, 0)
        ny = yi + np.where(diag, np.sign(s).astype(np.int64),
                           np.where(east, 0, np.where(pos, 1, -1)))
        if compat:
            nx = nx + np.where(diag & ~pos, 1, 0)
            ny = np.where(diag & ~pos, yi - 1, ny)
        x[active], y[active] = nx, ny
        steps[active] += 1
        trip_parts.append(active)
        cell_parts.append(nx + columns * ny)
        keep = ((nx < x1[active]) | (ny != y1[active])) & (steps[active] < cap[active])
        active = active[keep]
    return np.concatenate(trip_parts), np.concatenate(cell_parts)


def _walker(compat: bool, columns: int):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            trip, cells = walk_cells(pdf["x0"].to_numpy(), pdf["y0"].to_numpy(),
                                     pdf["x1"].to_numpy(), pdf["y1"].to_numpy(), compat, columns)
            weights = pdf["trips"].to_numpy()[trip]
            out = (pd.DataFrame({"cell_id": cells.astype(np.int32), "trips": weights})
                   .groupby("cell_id", as_index=False)["trips"].sum())
            yield out
    return run


def route_cell_counts(trips: DataFrame, compat: bool = False, grid: Grid = AREA) -> DataFrame:
    """Trips per grid cell along each trip's path.

    ``trips`` needs ``start_lon, start_lat, end_lon, end_lat``. Endpoints are ordered
    west to east (the pickup first when both share a column). Each trip counts once
    per cell it visits.
    """
    sx, sy = cell_x(F.col("start_lon"), grid), cell_y(F.col("start_lat"), grid)
    ex, ey = cell_x(F.col("end_lon"), grid), cell_y(F.col("end_lat"), grid)
    swap = ex < sx
    pairs = (trips.select(F.when(swap, ex).otherwise(sx).alias("x0"),
                          F.when(swap, ey).otherwise(sy).alias("y0"),
                          F.when(swap, sx).otherwise(ex).alias("x1"),
                          F.when(swap, sy).otherwise(ey).alias("y1"))
             .groupBy("x0", "y0", "x1", "y1").agg(F.count(F.lit(1)).alias("trips")))
    cells = pairs.mapInPandas(_walker(compat, grid.columns), WALK_OUTPUT)
    return cells.groupBy("cell_id").agg(F.sum("trips").alias("trips"))
