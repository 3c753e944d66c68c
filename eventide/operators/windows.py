"""Event-time windows: sliding counts, top-N per window and arrival watermarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import exclusive_prefix_max

_MICROS = 1_000_000


def window_bucket(ts: Column, slide_s: int) -> Column:
    """Epoch-aligned start (in seconds) of the ``slide_s`` bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(slide_s * _MICROS)).cast("bigint") * slide_s


def bucket_counts(df: DataFrame, ts: str, keys: list[str], size_s: int, slide_s: int,
                  first_start: Column | None = None) -> DataFrame:
    """Rows per slide bucket and ``keys``, the form in which :func:`windows_of_buckets` takes them.

    ``first_start`` optionally gives, per row, the earliest window start the row may
    count in (used to drop late rows from already-closed windows).
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    bucket = window_bucket(F.col(ts), slide_s)
    lowest = bucket - (size_s - slide_s)
    if first_start is not None:
        lowest = F.greatest(lowest, first_start)
    return (df.select(bucket.alias("_bucket"), lowest.alias("_lowest"), *keys).filter("_lowest <= _bucket")
            .groupBy("_bucket", "_lowest", *keys).agg(F.count(F.lit(1)).alias("_n")))


def windows_of_buckets(buckets: DataFrame, keys: list[str], size_s: int, slide_s: int, out: str) -> DataFrame:
    """Counts per (window, keys) from counts per bucket.

    The windows that hold a bucket start in two blocks of ``size_s`` at most. So a count is shuffled
    twice, by block and keys, and becomes up to ``size/slide`` rows only where those are added up.
    """
    block = [F.floor(F.col(c) / F.lit(size_s)) * size_s for c in ("_lowest", "_bucket")]
    dealt = (buckets.withColumn("_block", F.explode(F.array_distinct(F.array(*block)))).repartition("_block", *keys))
    starts = F.sequence(F.greatest("_lowest", "_block"), F.least(F.col("_bucket"), F.col("_block") + (size_s - slide_s)),
                        F.lit(slide_s).cast("bigint"))
    return (dealt.select("_block", *keys, "_n", F.explode(starts).alias("_start"))
            .groupBy("_block", *keys, "_start").agg(F.sum("_n").alias(out))
            .select(F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"), *keys, out))


def sliding_counts(df: DataFrame, ts: str, keys: list[str], size_s: int, slide_s: int, out: str = "count",
                   first_start: Column | None = None) -> DataFrame:
    """Counts per (window, keys) over epoch-aligned windows ``[s, s + size)``, ``s`` a
    multiple of ``slide_s``. Rows are counted per slide bucket first."""
    return windows_of_buckets(bucket_counts(df, ts, keys, size_s, slide_s, first_start), keys, size_s, slide_s, out)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``; ties get distinct ranks.

    Spark plans ``row_number() <= n`` with a group limit before the shuffle, so at
    most ``n`` rows per group and input partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def arrival_watermarks(events: DataFrame, arrival: str, event_time: str, delay_s: int,
                       out: str = "watermark") -> DataFrame:
    """Add, per row, the event-time watermark in force when the row arrived.

    The watermark is the largest ``event_time`` among rows that arrived strictly
    earlier, minus ``delay_s``; null when nothing arrived earlier. Rows are reduced
    to one per distinct arrival time before the ordered scan.
    """
    per_arrival = events.groupBy(arrival).agg(F.max(event_time).alias("_latest"))
    scanned = exclusive_prefix_max(per_arrival, arrival, "_latest", "_seen")
    marks = scanned.select(arrival, (F.col("_seen") - F.expr(f"INTERVAL {delay_s} SECONDS")).alias(out))
    return events.join(marks, arrival)
