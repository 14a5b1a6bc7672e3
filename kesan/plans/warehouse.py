"""Warehouse models over the clean zone, as jobs of (spark, folder).

`warehouse()` builds the ten objects lazily over a backfill of every eligible
sheet; the functions below store one object each and return what is stored.
`build_event_warehouse` in `plans.warehouse_store` builds all from a stored clean zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.derive import group_event_name, surrogate_key
from kesan.operators.warehouse import Warehouse
from kesan.plans.responses import batch
from kesan.plans.warehouse_store import store_object
from kesan.session import materialize, work_dir


def warehouse(spark: SparkSession, root: str, as_of: str | datetime = config.DEFAULT_AS_OF) -> Warehouse:
    """The warehouse over a backfill of every eligible sheet.

    The clean zone feeds five models (four histories and the fact), so it is
    stored once and every model scans only the columns it needs.
    """
    b = batch(spark, root, as_of)
    return Warehouse(materialize(b.clean, "clean-zone"), b.tables.cabinets)


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Build and store one object with what it depends on, and return the stored table."""
    return store_object(warehouse(spark, root), work_dir(spark, "warehouse"), name)


def dim_events_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_events_history")


def dim_events(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_events")


def dim_instances_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_instances_history")


def dim_instances(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_instances")


def dim_degree_programs_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_degree_programs_history")


def dim_degree_programs(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_degree_programs")


def dim_professions_history(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_professions_history")


def dim_professions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_professions")


def fact_rates_by_responses(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "fact_rates_by_responses")


def view_fact_rates_by_responses(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "view_fact_rates_by_responses")


def events_without_cabinet(spark: SparkSession, root: str) -> DataFrame:
    """Events with fact rows but no event-dimension row (hence missing from
    the reporting view), with their fact rows and clean date span."""
    w = warehouse(spark, root)
    spans = w.clean.groupBy("event").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spans = spans.select(group_event_name("event").alias("event_name"), "lo", "hi").groupBy("event_name").agg(
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"))
    fact_counts = w.fact.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_fact_rows"))
    dim_ids = w.events.select(F.col("id").alias("event_id")).distinct()
    missing = fact_counts.join(dim_ids, "event_id", "left_anti")
    named = spans.select(
        "event_name", "first_date", "last_date",
        surrogate_key("event_name").alias("event_id"))
    return missing.join(named, "event_id").select("event_name", "n_fact_rows", "first_date", "last_date")
