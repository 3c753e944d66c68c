"""Least-squares lines per group, from Spark's built-in regression aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_lines(df: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """Per group, ``y = intercept + slope * x`` by ordinary least squares.

    The aggregates are one pass of partial sums per group, merged after the shuffle.
    Groups whose ``x`` values are all equal (including single rows) have no line and
    are left out.
    """
    return (df.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                 F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                 F.min(x).alias("_xmin"), F.max(x).alias("_xmax"))
            .filter(F.col("_xmin") < F.col("_xmax"))
            .drop("_xmin", "_xmax"))
