"""The command-line runner writes a job's result."""

import pytest

from eventide.__main__ import main


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    main(["geo.pickup_cell_counts", f"{data_root}/sf0.001", "--out", f"{scratch}/cells"])
    written = spark.read.parquet(f"{scratch}/cells")
    assert written.columns == ["cell_id", "rides"] and written.count() > 0


def test_rejects_unknown_jobs(data_root):
    with pytest.raises(SystemExit):
        main(["geo.no_such_job", f"{data_root}/sf0.001"])
