"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from eventide.plans import orders, rides, titles


@pytest.mark.parametrize("job", [rides.ride_event_order, orders.customer_running_spend,
                                 orders.book_revenue_ranking, rides.late_ride_events,
                                 rides.pickup_cell_sliding_top_n, titles.title_window_top_n])
def test_same_rows_with_other_partition_counts(spark, data_root, job):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Float sums may differ in the last bit with the order of addition.
    def canonical(rows):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)

    a, b = (canonical(r) for r in results)
    assert a == b and len(a) > 0
