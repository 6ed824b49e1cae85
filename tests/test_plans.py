"""Physical plans: filters reach the scan, rule evaluation stays in the JVM, top-k is limited per group."""

from fleetsense.plans import rules, timeseries


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_scan_filters_are_pushed(spark, sf_small):
    plan = _plan(timeseries.scan_telemetry(spark, sf_small))
    assert "PushedFilters" in plan and "EqualTo(asset_code" in plan and "GreaterThanOrEqual(ts" in plan


def test_rule_cycle_has_no_python_evaluation(spark, sf_small):
    plan = _plan(rules.evaluate_policies(spark, sf_small))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_window_scan_is_bounded_by_widest_window(spark, sf_small):
    plan = _plan(rules.policy_observations(spark, sf_small))
    assert "GreaterThanOrEqual(ts" in plan


def test_newest_values_are_limited_before_the_shuffle(spark, sf_small):
    assert "WindowGroupLimit" in _plan(timeseries.recent_values(spark, sf_small))


def test_day_partitions_are_pruned(spark, sf_small, scratch):
    from fleetsense.functions.columns import utc_date
    from fleetsense.operators import rules as rule_ops
    from fleetsense.operators import timeseries as ts_ops
    from fleetsense.sources.tables import read_tables

    m, assets, policies = read_tables(spark, sf_small, "measurements", "assets", "maintenance_policies")
    m.withColumn("event_date", utc_date("ts")).write.partitionBy("event_date").parquet(f"{scratch}/m")
    stored = spark.read.parquet(f"{scratch}/m")
    def date_bounded(plan):
        filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
        return any("event_date" in f and ">=" in f for f in filters)

    assert date_bounded(_plan(ts_ops.trailing_aggregate(stored, "2026-03-05T00:00:00Z", 60)))
    assert date_bounded(_plan(rule_ops.observe_policies(stored, assets, policies, "2026-03-05T00:00:00Z")))
