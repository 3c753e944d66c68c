"""The grid helpers as SQL scalar functions in the session catalogue.

They are SQL-bodied functions, so they run inside Spark's generated code with no
Python worker: ``in_area(lon, lat)``, ``cell_id(lon, lat)`` (null outside the area)
and ``cell_center(cell)`` returning ``struct<lon float, lat float>``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventide.functions.geo import AREA, Grid


def register_geo_functions(spark: SparkSession, grid: Grid = AREA) -> None:
    g = grid
    # Literals carry a D suffix so that SQL treats them as doubles, not decimals.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION in_area(lon FLOAT, lat FLOAT)
        RETURNS BOOLEAN
        RETURN NOT isnan(lon) AND NOT isnan(lat)
           AND lon >= {g.west!r}D AND lon <= {g.east!r}D
           AND lat >= {g.south!r}D AND lat <= {g.north!r}D""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION cell_id(lon FLOAT, lat FLOAT)
        RETURNS INT
        RETURN CASE WHEN in_area(lon, lat) THEN CAST(
            floor(({-g.west!r}D - abs(CAST(lon AS DOUBLE))) / {g.cell_lon!r}D)
            + {g.columns} * floor(({g.north!r}D - CAST(lat AS DOUBLE)) / {g.cell_lat!r}D) AS INT) END""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION cell_center(cell INT)
        RETURNS STRUCT<lon: FLOAT, lat: FLOAT>
        RETURN CASE WHEN cell IS NOT NULL THEN named_struct(
            'lon', CAST(-({-g.west!r}D - {g.cell_lon!r}D * pmod(cell, {g.columns}) - {g.cell_lon / 2!r}D) AS FLOAT),
            'lat', CAST({g.north!r}D - {g.cell_lat!r}D * floor(cell / {g.columns}) - {g.cell_lat / 2!r}D AS FLOAT)) END""")
