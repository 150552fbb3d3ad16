"""Corrected trips, the demand forecast and the tuned tip model on their own terms."""

from pyspark.sql import functions as F

from farebox.plans import demand, tip, trip_history, trip_tables
from farebox.sources.tables import yellow_trips


def test_correcting_twice_changes_nothing(spark, sf0001):
    once = trip_tables.latest_versions(yellow_trips(spark, sf0001))
    twice = trip_tables.latest_versions(once)
    assert once.count() == twice.count() > 0
    assert once.exceptAll(twice).isEmpty()


def test_forecast_uses_history_only_and_beats_last_week(spark, sf0001, tmp_path):
    root = str(tmp_path)
    for name in ("yellow_trips", "green_trips", "taxi_zones"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "yellow_trips":  # leave out everything after the history
            table = table.where(F.col("tpep_pickup_datetime") < "2019-06-01")
        table.write.parquet(f"{root}/{name}.parquet")
    key = ["LocationID", "pickup_date"]
    full = demand.zone_demand_forecast(spark, sf0001).toPandas().sort_values(key, ignore_index=True)
    past = demand.zone_demand_forecast(spark, root).toPandas().sort_values(key, ignore_index=True)
    assert len(full) == 265 * 30 and (full.forecast_trips >= 0).all()
    assert full.forecast_trips.equals(past.forecast_trips)
    week = demand.daily_demand(spark, sf0001, "2019-05-25", "2019-05-31").toPandas()
    last = {(z, d.weekday()): n for z, d, n in week.itertuples(index=False)}
    naive = [last.get((z, d.weekday()), 0) for z, d in zip(full.LocationID, full.pickup_date)]
    assert ((full.actual_trips - full.forecast_trips) ** 2).sum() <= ((full.actual_trips - naive) ** 2).sum()


def test_tuned_model_is_kept_and_as_good_as_the_plain_fit(spark, sf001):
    tuned = tip.tip_tuned_model(spark, sf001).toPandas()
    plain = tip.fit_tip_model(spark, sf001).predict(tip.with_split(tip.labelled_rows(spark, sf001))).toPandas()

    def error(rows):
        held = rows[rows.split == "eval"]
        return ((held.tip_amount - held.predicted_tip_amount) ** 2).mean()

    assert len(tuned) == len(plain) and tuned.predicted_tip_amount.notna().all()
    assert error(tuned) <= 1.01 * error(plain)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_withdrawn_file_moves_no_whole_rows_of_other_keys(spark):
    # Made-up keys: k1 stands in three files, k2 twice in one, k3 in the last two.
    rows = spark.createDataFrame([("k1", "a"), ("k1", "b"), ("k1", "c"), ("k2", "b"), ("k2", "b"), ("k3", "b"), ("k3", "c")],
                                 "unique_row_id string, source_file string")
    several = trip_history.keys_in_several_files(rows)
    assert sorted(tuple(r) for r in several.collect()) == [("k1", "a"), ("k3", "b")]
    stored = trip_history._first_rows(rows, several)
    assert sorted(tuple(r) for r in stored.collect()) == [("k1", "a"), ("k2", "b"), ("k2", "b"), ("k3", "b")]
    assert "hashpartitioning" not in stored._jdf.queryExecution().executedPlan().toString()
    left = trip_history.withdraw_file(stored, rows, "b", several)
    assert sorted(tuple(r) for r in left.collect()) == [("k1", "a"), ("k3", "c")]
    left = trip_history.withdraw_file(stored, rows, "a")
    assert sorted(tuple(r) for r in left.collect()) == [("k1", "b"), ("k2", "b"), ("k2", "b"), ("k3", "b")]


def test_a_withdrawal_reads_the_delivered_rows_once(spark, tmp_path):
    # Made-up keys: k1 stands twice in b and in c, k2 in b only; two rows lack a key or a file.
    rows = [("k1", "a"), ("k1", "b"), ("k1", "b"), ("k1", "c"), ("k2", "b"), (None, "a"), (None, "b"), ("k3", None)]
    spark.createDataFrame(rows, "unique_row_id string, source_file string").write.parquet(f"{tmp_path}/delivered")
    delivered = spark.read.parquet(f"{tmp_path}/delivered")
    stored = trip_history._first_rows(delivered, trip_history.keys_in_several_files(delivered)).localCheckpoint()
    left = trip_history.withdraw_file(stored, delivered, "a")
    assert sorted(map(str, map(tuple, left.collect()))) == ["('k1', 'b')", "('k1', 'b')", "('k2', 'b')", "(None, 'b')"]
    assert left.inputFiles() and not any("/delivered/" in name for name in left.inputFiles())
    again = trip_history.withdraw_file(left.localCheckpoint(), delivered, "a")
    assert again.exceptAll(left).isEmpty() and again.count() == 4
