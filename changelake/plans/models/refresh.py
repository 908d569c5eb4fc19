"""Incrementally refresh the two sales marts from newly loaded changes.

A full build scans every change log from the start, which takes longer than five minutes as the logs grow.
At that point, ingest and refresh every five minutes, and schedule the full run with its tests and export less often.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changelake.operators.merge import next_batch
from changelake.plans.ingest.load import INGEST, ingest, last_seq
from changelake.plans.models import daily_totals as daily
from changelake.plans.models import product_totals as product
from changelake.plans.models.marts import PRODUCT_SALES
from changelake.session import run_in_parallel
from changelake.sources.dataset import LOGS, open_warehouse, read_lake
from changelake.sources.warehouse import PART, Warehouse
from changelake.tables import INGEST_LOG, ORDERS, SourceTable

REFRESH = "refresh"
CONTRIBUTION_TABLES = (
    daily.ORDER_CONTRIBUTIONS,
    product.ITEM_CONTRIBUTIONS,
    product.ORDER_LINES,
)
MARTS_FROM_TOTALS = (
    (daily.DAILY_MART, daily.DAILY_TOTALS, daily.as_daily_sales),
    (product.PRODUCT_MART, product.PRODUCT_TOTALS, product.as_product_sales),
)


def refresh_sales_marts(warehouse: Warehouse) -> None:
    """Incrementally refresh the daily and product sales marts, with the same result as a full build.

    Each sequence range is checkpointed before processing, so an interrupted refresh first completes
    the same range. Rebuilt logs are reprocessed from the start.
    """
    generation = warehouse.progress(INGEST).get("generation", 0)
    latest_seq = last_seq(warehouse)
    if warehouse.progress(REFRESH).get("generation") != generation:
        for table in (
            *CONTRIBUTION_TABLES,
            *(totals for _, totals, _ in MARTS_FROM_TOTALS),
        ):
            warehouse.set_aside(table.name)
        warehouse.note_progress(
            REFRESH, generation=generation, done=None, goal=latest_seq
        )
    while (progress := warehouse.progress(REFRESH))["done"] != latest_seq:
        target_seq = (
            latest_seq if progress["goal"] == progress["done"] else progress["goal"]
        )
        warehouse.note_progress(REFRESH, goal=target_seq)
        _apply_log_range(warehouse, progress["done"], target_seq)
        warehouse.note_progress(REFRESH, done=target_seq)


def _apply_log_range(
    warehouse: Warehouse, after_seq: int | None, up_to_seq: int
) -> None:
    def read_changes(table: SourceTable) -> DataFrame:
        log = warehouse.read(table.log).filter(col("__seq") <= up_to_seq)
        return log if after_seq is None else log.filter(col("__seq") > after_seq)

    # A full build writes unpartitioned marts, but upserts need them partitioned.
    for mart, totals, to_mart in MARTS_FROM_TOTALS:
        if not totals.is_stored(warehouse):
            warehouse.set_aside(mart.name)
        elif not mart.is_stored(warehouse):
            warehouse.replace(
                mart.name,
                to_mart(warehouse.read(totals.name)).withColumn(PART, mart.part),
                [PART],
            )
    with next_batch(warehouse, REFRESH, up_to_seq) as batch:
        run_in_parallel(
            warehouse.spark,
            lambda: daily.apply_order_changes(batch, read_changes(ORDERS)),
            lambda: product.apply_product_changes(
                batch, *map(read_changes, product.PRODUCT_SOURCES)
            ),
        )


def incremental_batch_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new lake files, incrementally refresh both sales marts, and return the product mart."""
    warehouse = open_warehouse(spark, data_dir, output, INGEST_LOG, *LOGS)
    refresh_sales_marts(warehouse)
    ingest(read_lake(spark, data_dir), warehouse)
    refresh_sales_marts(warehouse)
    return warehouse.read(PRODUCT_SALES)
