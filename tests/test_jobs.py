"""Write jobs are idempotent and their outputs read back as the queries."""

from fleetsense.plans import ingest as ingest_plans
from fleetsense.plans import jobs
from fleetsense.sources.tables import read_table, read_tables


def test_ingest_rerun_adds_nothing(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "device_messages")
    for _ in range(2):
        jobs.ingest_device_messages(raw, f"{scratch}/readings", f"{scratch}/quarantine", "b1")
    stored = spark.read.parquet(f"{scratch}/readings")
    assert stored.count() == ingest_plans.ingest_device_messages(spark, sf_small).count()
    assert "event_date" in stored.columns
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert quarantined == ingest_plans.device_message_rejects(spark, sf_small).count()


def test_bus_publish_and_index(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "device_messages")
    jobs.publish_bus_records(raw, f"{scratch}/bus", f"{scratch}/quarantine", "b1")
    assert spark.read.text(f"{scratch}/bus").count() == ingest_plans.bridge_device_messages(spark, sf_small).count()
    records = read_table(spark, sf_small, "bus_records")
    jobs.index_bus_records(records, f"{scratch}/docs", "b1")
    jobs.index_bus_records(records, f"{scratch}/docs", "b1")
    assert spark.read.parquet(f"{scratch}/docs").count() == ingest_plans.index_bus_records(spark, sf_small).count()


def test_snapshots_and_dedupe(spark, sf_small, scratch):
    alerts, changes, orders, wo_changes, m = read_tables(spark, sf_small, "alerts", "alert_changes", "work_orders",
                                                         "work_order_changes", "measurements")
    jobs.write_alert_snapshot(alerts, changes, f"{scratch}/lifecycle", "v1")
    jobs.write_work_order_snapshot(orders, wo_changes, f"{scratch}/lifecycle", "v1")
    assert spark.read.parquet(f"{scratch}/lifecycle/alerts/version=v1").count() == alerts.count()
    assert spark.read.parquet(f"{scratch}/lifecycle/work_orders/version=v1").count() == orders.count()
    jobs.write_deduplicated_measurements(m, f"{scratch}/dedup")
    distinct = m.select("asset_code", "metric", "ts", "value").distinct().count()
    assert spark.read.parquet(f"{scratch}/dedup").count() == distinct


def test_cascade_snapshots(spark, sf_small, scratch):
    t = read_tables(spark, sf_small, "sites", "assets", "alerts", "work_orders", "maintenance_policies")
    jobs.write_cascade_snapshots(*t, [2, 3], [3], f"{scratch}/cascade", "v1")
    sites = spark.read.parquet(f"{scratch}/cascade/sites/version=v1")
    assert sites.where("id IN (2, 3)").count() == 0
    alerts = spark.read.parquet(f"{scratch}/cascade/alerts/version=v1")
    assert alerts.where("policy_id = 3").count() == 0


def test_api_points(spark, sf_small, scratch):
    raw, sites, assets = read_tables(spark, sf_small, "device_messages", "sites", "assets")
    jobs.store_api_points(raw, sites, assets, f"{scratch}/points", f"{scratch}/refused", "b1")
    status = ingest_plans.ingest_api_payloads(spark, sf_small)
    expected = status.where("status = 'ok'").groupBy().sum("inserted_points").first()[0] or 0
    assert spark.read.parquet(f"{scratch}/points").count() == expected


def test_sources_round_trip(spark, sf_small, scratch):
    from fleetsense.operators import ingest
    from fleetsense.sources import messages

    raw = messages.read_device_messages(spark, f"{sf_small}/device_messages.parquet")
    records, _ = ingest.bridge_device_messages(raw)
    messages.write_bus_records(ingest.bus_record_json(records), "text", f"{scratch}/bus")
    back = messages.read_bus_records(spark, "text", f"{scratch}/bus")
    docs = ingest.telemetry_documents(back)
    assert docs.where("parse_error").count() == 0 and docs.count() == records.count()
    messages.write_daily_telemetry(docs, f"{scratch}/telemetry")
    assert spark.read.parquet(f"{scratch}/telemetry").count() == records.count()


def test_entity_defaults_fill_missing_columns(spark, scratch):
    from fleetsense.sources import messages

    # made-up assets without status or created_at columns
    spark.createDataFrame([(1, "S-HVAC_1", "HVAC", 1)], "id long, code string, type string, site_id long") \
        .write.parquet(f"{scratch}/assets")
    row = messages.load_entity(spark, f"{scratch}/assets", "assets").first()
    assert row.status == "OK" and row.created_at is not None
