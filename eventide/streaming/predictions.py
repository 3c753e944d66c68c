"""Streaming travel-time prediction with a model that keeps learning.

The model is a least-squares line of duration on distance per (drop-off cell,
direction sector), kept as additive sums (count, Σx, Σy, Σx², Σxy) per hour in which
the rides ended. Its size is bounded by the grid and the hours, not by the rides.

A starting ride (START event inside the area) is predicted from every ride known so far that
ended before its hour began, with the line of its (drop-off cell, sector) or, when
that group has none yet, the line of its sector over all cells. So a START that arrives late
learns nothing from rides that ended after it. A ride trains the model once, however often its END
line was sent.

The hourly sums are scanned per group over a small table of (group, hour) keys, so
the large event table is only joined on equality and never ordered. Every batch writes its own sums
and predictions by batch id, so a retried batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.plans.geo import travel_time_features
from eventide.session import run_dir
from eventide.sources import feeds
from eventide.sources.tables import stream_table
from eventide.streaming.runner import run_available

MODEL_KEY = ["to_cell", "sector"]
SUMS = ["n", "sx", "sy", "sxx", "sxy"]
MODEL_SCHEMA = "to_cell int, sector int, hour timestamp, n double, sx double, sy double, sxx double, sxy double, batch bigint"
PREDICTION_COLUMNS = ["line_id", "ride_id", "event_time", "to_cell", "sector", "distance_km",
                      "predicted_duration_s", "model_rides", "model_level"]


def ride_sums(features: DataFrame, keys: list[str]) -> DataFrame:
    x, y = F.col("distance_km"), F.col("duration_s")
    return features.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))


def line_from_sums(prefix: str = "") -> tuple:
    n, sx, sy, sxx, sxy = (F.col(prefix + c) for c in SUMS)
    denom = n * sxx - sx * sx
    slope = F.when((n >= 2) & (denom > F.lit(1e-9) * n * sxx), (n * sxy - sx * sy) / denom)
    intercept = (sy - slope * sx) / n
    return slope, intercept


def sums_before_hour(model: DataFrame, starts: DataFrame, keys: list[str]) -> DataFrame:
    """Model sums per ``keys`` for each (keys, hour) that a start asks about: all rides that ended in earlier hours.

    The hourly sums and the asked (keys, hour) pairs form a small table whose
    running sums per ``keys`` are taken in hour order, ends of an hour after the starts
    of that hour.
    """
    hourly = model.groupBy(*keys, "hour").agg(*[F.sum(c).alias(c) for c in SUMS]).withColumn("_kind", F.lit(1))
    asked = starts.select(*keys, "hour").distinct().withColumn("_kind", F.lit(0))
    w = (Window.partitionBy(*keys).orderBy("hour", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (hourly.unionByName(asked, allowMissingColumns=True)
            .select(*keys, "hour", "_kind", *[F.coalesce(F.sum(c).over(w), F.lit(0.0)).alias(c) for c in SUMS])
            .filter(F.col("_kind") == 0).drop("_kind"))


def _lines(sums: DataFrame, keys: list[str], tag: str) -> DataFrame:
    slope, intercept = line_from_sums()
    return sums.select(*keys, "hour", F.col("n").cast("bigint").alias(f"{tag}_rides"),
                       slope.alias(f"{tag}_slope"), intercept.alias(f"{tag}_intercept"))


def predict_starts(starts: DataFrame, model: DataFrame) -> DataFrame:
    """Predicted durations of starting rides from hourly sums.

    A start uses the line of its (drop-off cell, sector) when that has one, and
    otherwise the line of its sector over all cells, built from the same sums.
    """
    cell = _lines(sums_before_hour(model, starts, MODEL_KEY), MODEL_KEY, "cell")
    sector = _lines(sums_before_hour(model, starts, ["sector"]), ["sector"], "sector")
    cell_pred = F.col("cell_intercept") + F.col("cell_slope") * F.col("distance_km")
    sector_pred = F.col("sector_intercept") + F.col("sector_slope") * F.col("distance_km")
    return (starts.join(cell, MODEL_KEY + ["hour"], "left")
                   .join(F.broadcast(sector), ["sector", "hour"], "left")
                   .select(*PREDICTION_COLUMNS[:6],
                           F.coalesce(cell_pred, sector_pred).alias("predicted_duration_s"),
                           F.when(cell_pred.isNotNull(), F.col("cell_rides"))
                           .when(sector_pred.isNotNull(), F.col("sector_rides")).alias("model_rides"),
                           F.when(cell_pred.isNotNull(), F.lit("cell"))
                           .when(sector_pred.isNotNull(), F.lit("sector")).alias("model_level")))


def travel_time_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Predict every ride that starts in the area, batch by batch; return all predictions so far."""
    out_dir = out_dir or run_dir(spark, "travel_time_predictions")
    model_dir, pred_dir = f"{out_dir}/model", f"{out_dir}/predictions"
    lines = stream_table(spark, data_dir, "ride_lines", feeds.FEED_LINE_SCHEMA, max_files_per_trigger)
    events = feeds.ride_events(lines).filter(
        geo.in_area(F.col("start_lon"), F.col("start_lat")) & geo.in_area(F.col("end_lon"), F.col("end_lat")))

    once = travel_time_features(events, ("ride_id", "line_id", "event_time", "is_start")).withColumn(
        "hour", F.date_trunc("hour", "event_time")).withColumn(
        "_start_line", F.when(F.col("is_start"), F.col("line_id"))).dropDuplicates(["ride_id", "_start_line"])

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        features = batch.checkpoint()
        (ride_sums(features.filter(~F.col("is_start")), [*MODEL_KEY, "hour"])
         .write.mode("overwrite").parquet(f"{model_dir}/batch={batch_id}"))
        model = session.read.schema(MODEL_SCHEMA).parquet(model_dir).filter(F.col("batch") <= batch_id)
        (predict_starts(features.filter("is_start"), model)
         .write.mode("overwrite").parquet(f"{pred_dir}/batch={batch_id}"))

    run_available(once.writeStream.foreachBatch(step), f"{out_dir}/checkpoint")
    schema = ("line_id bigint, ride_id bigint, event_time timestamp, to_cell int, sector int, "
              "distance_km double, predicted_duration_s double, model_rides bigint, model_level string, "
              "batch bigint")
    return spark.read.schema(schema).parquet(pred_dir).select(*PREDICTION_COLUMNS)
