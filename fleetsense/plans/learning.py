"""Model-backed jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.operators import early_warning, false_alarms
from fleetsense.plans import defaults
from fleetsense.sources.tables import read_tables


def false_alarm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out closed work orders scored with their probability of being a false alarm."""
    return false_alarms.false_alarm_scores(*read_tables(spark, data_dir, "work_orders", "alerts",
                                                       "maintenance_policies", "assets"))


def breach_early_warning(spark: SparkSession, data_dir: str, learn_until: str = defaults.LEARN_UNTIL,
                         last: str = defaults.LAST_CUT) -> DataFrame:
    """Each hour of the last day: which equipment will pass a HIGH threshold within the next hour."""
    return early_warning.breach_early_warning(*read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies"),
                                              learn_until, learn_until, last)
