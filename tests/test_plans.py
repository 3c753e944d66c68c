"""Physical plans: pushed scan filters, pruned columns and no Python in batch jobs."""

from eventide.plans import cells, geo, rides, text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_pushes_filters_into_parquet(spark, data_root):
    plan = _plan(cells.cell_range_scan(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan and "version_ms" in plan.split("PushedFilters")[1][:400]
    assert "In(family" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(text.word_frequency_space(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<text:string>" in plan


def test_batch_jobs_stay_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (rides.ride_dedupe, rides.late_ride_events, geo.trip_distances, geo.travel_time_model):
        plan = _plan(job(spark, folder))
        assert "Python" not in plan and "ArrowEvalPython" not in plan
