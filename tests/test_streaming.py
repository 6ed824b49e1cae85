"""Streams over files landed in arrival order, stopped and restarted, equal their batch jobs."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetsense.operators import ingest, lifecycle
from fleetsense.sources.schemas import schema
from fleetsense.sources.tables import read_table, read_table_stream
from fleetsense.plans import rule_store
from fleetsense.streaming import jobs
from tests import fleet

ONCE = {"availableNow": True}


def _parts(df, order, n=4):
    ranged = df.repartitionByRange(n, *order).withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    return [ranged.where(F.col("_p") == i).drop("_p") for i in range(n)]


def _run_twice(start, parts, src, tail=None):
    for p in parts[: len(parts) // 2]:
        p.coalesce(1).write.mode("append").parquet(src)
    for q in start():
        q.awaitTermination()
    for p in parts[len(parts) // 2:] + ([tail] if tail is not None else []):
        p.coalesce(1).write.mode("append").parquet(src)
    for q in start():
        q.awaitTermination()


def test_device_ingest_survives_restart(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "device_messages")
    start = lambda: [jobs.start_device_ingest(read_table_stream(spark, f"{scratch}/in", "device_messages", 1),
                                              f"{scratch}/out", f"{scratch}/ckpt", ONCE)]
    _run_twice(start, _parts(raw, ["received_at", "seq"]), f"{scratch}/in")
    got = jobs.read_ingested_readings(spark, f"{scratch}/out")
    want = ingest.ingest_device_messages(raw)[0]
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_late_messages_and_records_are_stored_once(spark, scratch):
    t = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
    # Made-up messages: the last file is 2.5 hours behind and repeats one message and one rejected one.
    body = bytearray(b'{"metrics": {"temperature": 20.5}}')
    late = t - timedelta(hours=2, minutes=30)
    files = [[(1, "a/b/c", body, t), (2, "a/b", body, t)], [(3, "a/b/c", body, t + timedelta(hours=1))],
             [(4, "a/b/c", body, t + timedelta(hours=2))],
             [(0, "a/b/c", body, late), (1, "a/b/c", body, t), (2, "a/b", body, t)]]
    messages = [spark.createDataFrame(f, schema("device_messages")) for f in files]
    start = lambda: [jobs.start_device_ingest(read_table_stream(spark, f"{scratch}/in", "device_messages", 1),
                                              f"{scratch}/out", f"{scratch}/ckpt", ONCE)]
    _run_twice(start, messages, f"{scratch}/in")
    assert sorted(r.seq for r in jobs.read_ingested_readings(spark, f"{scratch}/out").collect()) == [0, 1, 3, 4]
    assert [r.seq for r in spark.read.parquet(f"{scratch}/out/rejects").collect()] == [2]

    columns = [f.name for f in schema("bus_records")]
    records = [m.select(*[{"kafka_partition": F.lit(0), "kafka_offset": F.col("seq"), "kafka_ts": F.col("received_at"),
                           "value": F.lit("{}")}.get(c, F.lit(None)).cast(schema("bus_records")[c].dataType).alias(c)
                          for c in columns]) for m in messages]
    start = lambda: [jobs.start_bus_indexing(read_table_stream(spark, f"{scratch}/bus", "bus_records", 1),
                                             f"{scratch}/docs", f"{scratch}/bus-ckpt", ONCE)]
    _run_twice(start, records, f"{scratch}/bus")
    assert sorted(r.kafka_offset for r in spark.read.parquet(f"{scratch}/docs").collect()) == [0, 1, 2, 3, 4]


def test_alert_changes_out_of_order(spark, sf_small, scratch):
    alerts = read_table(spark, sf_small, "alerts")
    changes = read_table(spark, sf_small, "alert_changes")
    # deliver the log newest first, so older changes arrive after newer ones
    parts = _parts(changes.withColumn("_k", -F.unix_micros("changed_at")), ["_k"])
    parts = [p.drop("_k") for p in parts]
    start = lambda: list(jobs.start_alert_changes(read_table_stream(spark, f"{scratch}/in", "alert_changes", 1),
                                                  alerts, f"{scratch}/out", f"{scratch}/ckpt", ONCE))
    _run_twice(start, parts, f"{scratch}/in")
    want = sorted(lifecycle.apply_alert_changes(alerts, changes)[0].collect())
    assert sorted(jobs.read_current_alerts(spark, f"{scratch}/out", alerts).collect()) == want
    rejected = spark.read.parquet(f"{scratch}/out/rejects")
    assert sorted(r.seq for r in rejected.collect()) == sorted(r.seq for r in lifecycle.apply_alert_changes(alerts, changes)[1].collect())
    # folding the updates into a snapshot changes nothing a reader sees
    assert jobs.compact_alert_updates(spark, f"{scratch}/out", alerts) >= 0
    assert sorted(jobs.read_current_alerts(spark, f"{scratch}/out", alerts).collect()) == want


def test_dedupe_within_tolerance(spark, scratch):
    t = datetime(2026, 3, 2, tzinfo=timezone.utc)
    # made-up messages: a copy 10 minutes later (dropped) and one 3 hours later (may reappear)
    rows = [(1, "a/b/c", b"x", t), (2, "a/b/c", b"x", t + timedelta(minutes=10)), (3, "A/b/c", b"x", t),
            (4, "a/b/c", b"y", t + timedelta(minutes=20)), (5, "a/b/c", b"x", t + timedelta(hours=3))]
    df = spark.createDataFrame(rows, schema("device_messages"))
    start = lambda: [jobs.start_message_dedupe(read_table_stream(spark, f"{scratch}/in", "device_messages", 1),
                                               f"{scratch}/out", f"{scratch}/ckpt", 60, ONCE)]
    _run_twice(start, _parts(df, ["received_at", "seq"], 3), f"{scratch}/in")
    seqs = sorted(r.seq for r in jobs.read_deduplicated_messages(spark, f"{scratch}/out").collect())
    assert seqs[:3] == [1, 3, 4] and 2 not in seqs


def test_metric_series_closes_windows(spark, sf_small, scratch):
    m = read_table(spark, sf_small, "measurements")
    tail = m.agg(F.max("ts").alias("t")).select(
        *[F.lit(0.0 if f.name == "value" else None).cast(f.dataType).alias(f.name) for f in schema("measurements") if f.name != "ts"],
        (F.col("t") + F.expr("INTERVAL 1 DAY")).alias("ts")).select(*schema("measurements").fieldNames())
    start = lambda: [jobs.start_metric_series(read_table_stream(spark, f"{scratch}/in", "measurements", 1),
                                              f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE)]
    _run_twice(start, _parts(m, ["received_at", "point_id"]), f"{scratch}/in", tail)
    got = spark.read.parquet(f"{scratch}/out")
    ok = m.where(F.col("value").isNotNull() & ~F.isnan("value"))
    batch = ok.groupBy("asset_code", "metric", F.date_trunc("minute", "ts").alias("bucket_start")).agg(
        F.count("value").alias("readings"))
    assert got.count() > 0.9 * batch.count()
    assert got.join(batch, ["asset_code", "metric", "bucket_start"]).where(got.readings > batch.readings).count() == 0


def test_streamed_rule_cycles_equal_batch_cycles(spark, sf_small, scratch):
    from fleetsense.plans import rule_store
    from fleetsense.sources.tables import table_path

    m, alerts, orders, assets, policies = (read_table(spark, sf_small, t) for t in
                                           ("measurements", "alerts", "work_orders", "assets", "maintenance_policies"))
    streamed, batched = f"{scratch}/streamed", f"{scratch}/batched"
    for store in (streamed, batched):
        rule_store.init_rule_store(store, alerts, orders, assets)
    start = lambda: [jobs.start_policy_evaluation(read_table_stream(spark, f"{scratch}/in", "measurements", 1), streamed,
                                                  table_path(sf_small, "maintenance_policies"), f"{scratch}/ckpt",
                                                  trigger=ONCE)]
    _run_twice(start, _parts(m, ["received_at", "point_id"], 4), f"{scratch}/in")
    # the exact time of each cycle is kept beside its tail of telemetry
    times = sorted({r.as_of for r in spark.read.parquet(f"{scratch}/ckpt/tail").select("as_of").distinct().collect()})
    assert len(times) >= 3
    for t in times:
        as_of = t.replace(tzinfo=timezone.utc)
        arrived = m.where(F.col("received_at") <= F.lit(as_of))
        rule_store.run_rule_cycle(spark, batched, arrived, policies, as_of)
    cols = ["asset_id", "policy_id", "triggered_at", "severity", "metric_value", "message"]
    a = rule_store.read_store_table(spark, streamed, "alerts").select(*cols)
    b = rule_store.read_store_table(spark, batched, "alerts").select(*cols)
    assert a.count() > alerts.count() and sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_rule_stream_sees_current_tables_and_keeps_its_alerts(spark, scratch):
    """Made-up readings: the weak flow of pump a is seen in every cycle."""
    t, pump, farm = fleet.AS_OF, "MILL-7-PUMP_a", "FARM-2-CHILLER_milk"
    paths = {n: f"{scratch}/{n}" for n in ("assets", "alert_changes", "maintenance_policies", "measurements")}

    def put(name, rows):
        fleet.frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(paths[name])

    def arrive(number, *readings, at=t):
        rows = [(100 * number + i, code, "S", "T", metric, value, ts, at) for i, (code, metric, value, ts) in enumerate(readings)]
        fleet.frame(spark, "measurements", rows).coalesce(1).write.mode("append").parquet(paths["measurements"])
        jobs.start_policy_evaluation(
            read_table_stream(spark, paths["measurements"], "measurements", 1), f"{scratch}/store", paths["maintenance_policies"],
            f"{scratch}/ckpt", trigger=ONCE, assets_path=paths["assets"], changes_path=paths["alert_changes"],
            history_path=paths["measurements"]).awaitTermination()
        alerts = rule_store.read_store_table(spark, f"{scratch}/store", "alerts").orderBy("id").collect()
        return [(a.asset_id, a.policy_id) for a in alerts]

    put("assets", fleet.ASSETS[:1])
    put("maintenance_policies", fleet.POLICIES[1:2])
    put("alert_changes", [])
    rule_store.init_rule_store(f"{scratch}/store", *(fleet.frame(spark, n, []) for n in ("alerts", "work_orders", "assets")))
    low = (pump, "flow_lpm", 5.0, t)
    assert arrive(1, low, (farm, "humidity", 90.0, t)) == [(1, 22)]
    # A second batch at the same moment keeps the alert and raises none twice.
    assert arrive(2, low) == [(1, 22)]
    # Once acknowledged, the alert is raised again.
    put("alert_changes", [(1, t + timedelta(seconds=30), 1, "ack")])
    assert arrive(3, low, at=t + timedelta(minutes=1)) == [(1, 22), (1, 22)]
    # A new asset takes part at once.
    put("assets", fleet.ASSETS)
    assert arrive(4, ("MILL-7-PUMP_b", "flow_lpm", 5.0, t), at=t + timedelta(minutes=2)) == [(1, 22), (1, 22), (2, 22)]
    # A new policy sees readings that arrived before it.
    put("maintenance_policies", fleet.POLICIES)
    assert arrive(5, low, at=t + timedelta(minutes=3))[3:] == [(4, 24)]
    status = {a.id: a.status for a in rule_store.read_store_assets(
        spark, f"{scratch}/store", assets=fleet.frame(spark, "assets", fleet.ASSETS)).collect()}
    assert status == {1: "CRITICAL", 2: "CRITICAL", 3: "OK", 4: "WARNING"}
