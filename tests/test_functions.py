"""Column helpers and the distributed ordering helpers against plain single-window versions."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import compare, hour_bucket, key_seq, key_ts, minute_bucket, order_key, utc_date
from fleetsense.functions.formatting import alert_message, shortest_decimal, two_decimals
from fleetsense.functions.ranking import global_rank, global_row_number
from fleetsense.functions.sequences import latest_marker, with_previous

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _series(spark, n=3000, seed=7):
    """Made-up readings: key 'hot' holds a third of the rows, spread over many hours."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}"
        ts = T0 + timedelta(seconds=rnd.randint(0, 3 * 86400))
        rows.append((key, ts, i, float(rnd.randint(0, 20)), rnd.random() < 0.4))
    return spark.createDataFrame(rows, "k string, ts timestamp, id long, value double, flag boolean").repartition(8)


def test_row_numbers_and_ranks(spark):
    df = spark.range(2000).select(F.col("id"), (F.col("id") * 7919 % 2000).alias("v"), (F.col("id") % 13).alias("g"))
    got = {r.v: r.position for r in global_row_number(df, [F.col("v").asc()], "position").collect()}
    assert got == {v: v + 1 for v in range(2000)}
    ranked = {r.id: r.rank for r in global_rank(df, ["g"]).collect()}
    want = {r.id: r.rank for r in df.withColumn("rank", F.rank().over(Window.orderBy(F.col("g").desc()))).collect()}
    assert ranked == want


def test_previous_row_across_buckets_equals_plain_lag(spark):
    df = _series(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    plain = df.select("id", F.lag("ts").over(w).alias("pt"), F.lag("value").over(w).alias("pv"))
    bucketed = with_previous(df, ["k"], "ts", "id", ["ts", "value"]).select(
        "id", F.col("previous_ts").alias("pt"), F.col("previous_value").alias("pv"))
    assert sorted(plain.collect()) == sorted(bucketed.collect())


def test_latest_marker_equals_running_max(spark):
    df = _series(spark).withColumn("m", F.when(F.col("flag"), order_key("ts", "id")))
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("id", F.max("m").over(w).alias("e"))
    bucketed = latest_marker(df, ["k"], "ts", "id", "m", "e").select("id", "e")
    assert sorted(plain.collect()) == sorted(bucketed.collect())


def test_order_key_round_trip_and_order(spark):
    rows = [(T0, 5), (T0, -3), (T0 + timedelta(microseconds=1), 0), (datetime(1969, 12, 31, tzinfo=timezone.utc), 9)]
    df = spark.createDataFrame(rows, "ts timestamp, seq long").withColumn("k", order_key("ts", "seq"))
    out = df.select("ts", "seq", key_ts(F.col("k")).alias("t2"), key_seq(F.col("k")).alias("s2"), "k").collect()
    assert all(r.ts == r.t2 and r.seq == r.s2 for r in out)
    assert [(r.ts, r.seq) for r in sorted(out, key=lambda r: r.k)] == sorted((r.ts, r.seq) for r in out)


def test_utc_buckets(spark):
    t = datetime(2026, 3, 4, 23, 59, 59, 999999, tzinfo=timezone.utc)
    r = spark.createDataFrame([(t,)], "ts timestamp").select(
        hour_bucket("ts").alias("h"), minute_bucket("ts").alias("m"), utc_date("ts").alias("d")).first()
    assert (r.h.hour, r.m.minute, str(r.d)) == (23, 59, "2026-03-04")


def test_comparator_truth_table(spark):
    cases = [(5.0, 5.0, ">", False), (5.0, 5.0, ">=", True), (4.0, 5.0, "<", True), (5.0, 5.0, "<=", True),
             (5.0, 5.0, "=", True), (5.0, 5.0, "!=", False), (None, 5.0, ">", False), (6.0, 5.0, None, False)]
    df = spark.createDataFrame([c[:3] for c in cases], "v double, t double, c string")
    got = [r.f for r in df.select(compare(F.col("v"), F.col("t"), F.col("c")).alias("f")).collect()]
    assert got == [c[3] for c in cases]


def test_number_text(spark):
    df = spark.createDataFrame([(2.675, 21.0), (1.005, 1.45), (100001.0, 10000000.0), (-2.675, 0.1)], "v double, t double")
    out = df.select(two_decimals(F.col("v")).alias("v"), shortest_decimal(F.col("t")).alias("t")).collect()
    # 1.005 * 100 is 100.4999... in binary, so half-up on the double gives 1.00
    assert [(r.v, r.t) for r in out] == [("2.68", "21.0"), ("1.00", "1.45"), ("100001.00", "10000000.0"), ("-2.67", "0.1")]
    msg = df.select(alert_message(F.lit("Too warm"), F.col("v"), F.col("t")).alias("m")).first().m
    assert msg == "Too warm - Valeur: 2.68, Seuil: 21.0"


def test_broadcast_only_under_the_bound(spark):
    from fleetsense.functions.sizing import broadcast_if_small

    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in small.join(broadcast_if_small(small, 10), "id")._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in big.join(broadcast_if_small(big, 10), "id")._jdf.queryExecution().analyzed().toString().lower()


def test_time_range_bounds_and_day_partitions(spark):
    from fleetsense.functions.timeparams import restrict_time

    rows = [(T0 + timedelta(hours=h),) for h in range(0, 72, 6)]
    df = spark.createDataFrame(rows, "ts timestamp").withColumn("event_date", utc_date("ts"))
    got = restrict_time(df, "2026-03-03T00:00:00Z", "2026-03-04T00:00:00Z").collect()
    assert [r.ts.hour for r in got] == [0, 6, 12, 18, 0]
    open_end = restrict_time(df, "2026-03-03T00:00:00Z", "2026-03-04T00:00:00Z", end_inclusive=False).count()
    assert open_end == 4


def test_flatline_runs_cross_hour_buckets(spark):
    from fleetsense.operators.maintenance_review import sensor_flatlines
    from fleetsense.sources.schemas import schema

    # made-up series: ten identical readings spanning an hour boundary, then a change
    start = T0 + timedelta(minutes=55)
    values = [21.5] * 10 + [21.6, 21.5]
    rows = [(i, "S-HVAC_1", "S", "HVAC", "temp_supply_air", v, start + timedelta(minutes=i), start)
            for i, v in enumerate(values)]
    runs = sensor_flatlines(spark.createDataFrame(rows, schema("measurements")), 8).collect()
    assert [(r.readings, r.value) for r in runs] == [(10, 21.5)]


def test_runs_join_over_hours_and_end_at_gaps(spark):
    from fleetsense.functions.sequences import run_summaries

    # made-up series: (minute, state, value); two hours without a change, an inner run, a quiet spell
    rows = [(50, True, 1.0), (70, True, 5.0), (130, True, 3.0), (131, False, 0.0), (132, True, 7.0), (133, False, 0.0), (190, False, 2.0), (500, False, 4.0)]
    df = spark.createDataFrame([("k", i, T0 + timedelta(minutes=m), s, v) for i, (m, s, v) in enumerate(rows)],
                               "key string, id long, ts timestamp, state boolean, value double")

    def found(gap):
        return sorted(((r.start_ts - r0).seconds // 60, (r.end_ts - r0).seconds // 60, r.state, r.readings, r.min_value, r.max_value)
                      for r in run_summaries(df, ["key"], "ts", "id", "state", "value", gap).collect())
    r0 = df.agg({"ts": "min"}).first()[0] - timedelta(minutes=50)
    assert found(None) == [(50, 130, True, 3, 1.0, 5.0), (131, 131, False, 1, 0.0, 0.0), (132, 132, True, 1, 7.0, 7.0), (133, 500, False, 3, 0.0, 4.0)]
    assert found(59) == [(50, 70, True, 2, 1.0, 5.0), (130, 130, True, 1, 3.0, 3.0), (131, 131, False, 1, 0.0, 0.0), (132, 132, True, 1, 7.0, 7.0),
                         (133, 190, False, 2, 0.0, 2.0), (500, 500, False, 1, 4.0, 4.0)]


def stuck_sensors(spark):
    """Made-up series: each of five sensors repeats one value ten times over an hour boundary, then changes."""
    from fleetsense.sources.schemas import schema

    start = T0 + timedelta(minutes=55)
    rows = [(100 * s + i, f"S-HVAC_{s}", "S", "HVAC", "power_kw", 21.5 if i < 10 else 21.6 + i, start + timedelta(minutes=i), start)
            for s in range(5) for i in range(12)]
    return spark.createDataFrame(rows, schema("measurements"))


def test_wide_form_of_large_telemetry_is_spread_over_more_tasks(spark, monkeypatch):
    from fleetsense.functions import sizing
    from fleetsense.operators.timeseries import pivot_readings_wide

    readings = stuck_sensors(spark)
    usual = sorted(map(str, pivot_readings_wide(readings).collect()))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5)
    found = pivot_readings_wide(readings)
    assert found.rdd.getNumPartitions() == 12
    assert sorted(map(str, found.collect())) == usual and len(usual) == 60


def test_runs_of_large_telemetry_are_spread_over_more_tasks(spark, monkeypatch):
    from fleetsense.functions import sizing
    from fleetsense.operators.maintenance_review import sensor_flatlines

    readings = stuck_sensors(spark)
    usual = sorted(map(str, sensor_flatlines(readings, 8).collect()))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5)
    found = sensor_flatlines(readings, 8)
    assert found.rdd.getNumPartitions() == 12
    assert sorted(map(str, found.collect())) == usual and len(usual) == 5
