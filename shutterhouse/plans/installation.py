"""End-to-end daily pipeline: ingest a feed delivery and load the warehouse."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from shutterhouse.plans.ingest.run import run_ingest
from shutterhouse.plans.warehouse.corrections import DIMENSION_SOURCES
from shutterhouse.plans.warehouse.run import run_warehouse
from shutterhouse.schemas.operational import OPERATIONAL_TABLES
from shutterhouse.schemas.warehouse import EPOCH
from shutterhouse.sources.csv_feeds import Delivery
from shutterhouse.sources.store import Store


def run_day(
    spark: SparkSession,
    delivery: Delivery,
    operational_dir: str,
    warehouse_dir: str,
    run_date: date,
    *,
    epoch: date = EPOCH,
    strict: bool = False,
) -> DataFrame:
    """Ingest a delivery, load the warehouse from the result, and return the load metrics.

    If ingestion fails, the warehouse is not modified. New rows get ids above the highest id the
    warehouse has seen, including those of deleted rows; a lower id would fall below a high-water
    mark or inherit a deleted user's history.
    """
    operational = Store(spark, operational_dir)
    warehouse = Store(spark, warehouse_dir)
    for dimension, (table, id_column) in DIMENSION_SOURCES.items():
        operational[table].reserve_ids(warehouse[dimension].highest(id_column))
    load_time = datetime.combine(run_date, time.min)
    run_ingest(spark, delivery, operational.root, load_time, strict=strict)
    source_tables = operational.read_all(OPERATIONAL_TABLES)
    return run_warehouse(source_tables, warehouse.root, run_date, epoch=epoch)


def set_up_installation(
    spark: SparkSession,
    delivery: Delivery,
    root: str,
    run_date: date,
    epoch: date = EPOCH,
) -> Store:
    """Ingest CSV feeds into `<root>/operational`, then load and return `<root>/warehouse`."""
    operational = Store(spark, f"{root}/operational")
    warehouse = Store(spark, f"{root}/warehouse")
    for table in OPERATIONAL_TABLES:
        operational[table].create()
    run_day(spark, delivery, operational.root, warehouse.root, run_date, epoch=epoch)
    return warehouse
