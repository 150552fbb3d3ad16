"""Physical plans: pushed filters, pruned columns and partitions, broadcast lookups."""

from pyspark.sql import functions as F

from farebox.plans import reports, storage


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(reports.trips_in_period(spark, sf001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_count_reads_no_trip_columns(spark, sf001):
    plan = plan_text(reports.zero_fare_count(spark, sf001))
    assert "ReadSchema: struct<fare_amount:double>" in plan


def test_zone_lookup_is_broadcast_after_aggregation(spark, sf001):
    plan = plan_text(reports.revenue_by_pickup_zone(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_day_range_opens_only_its_partitions(spark, sf001):
    table = storage.partitioned_clustered_trips(spark, sf001)
    query = storage.vendors_in_dropoff_days(table, "2019-03-01", "2019-03-15")
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan_text(query)
    opened = (table.where((F.col("dropoff_date") >= "2019-03-01") & (F.col("dropoff_date") <= "2019-03-15"))
                   .select(F.to_date("tpep_dropoff_datetime").alias("d")).distinct().count())
    assert opened == 15
    want = sorted(r[0] for r in reports.vendors_in_dropoff_range(spark, sf001).collect() if r[0] is not None)
    got = sorted(r[0] for r in query.collect() if r[0] is not None)
    assert got == want


def test_month_rewrite_replaces_only_its_folder(spark, sf001):
    df = storage.write_month_partition(spark, sf001)
    counts = {r["month"]: r["count"] for r in df.groupBy("month").count().collect()}
    trips = reports.yellow_trips(spark, sf001)
    for m, n in counts.items():
        assert n == trips.where(F.col("source_file") == f"yellow_tripdata_2019-{m:02d}.parquet").count()


def test_good_line_filter_stays_above_the_split(spark, sf001):
    from farebox.plans import ingest
    plan = ingest.csv_scan_typed(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("split(" in f for f in filters)
    assert "Generate" in plan
