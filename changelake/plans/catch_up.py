"""Process a backlog end to end: topics to lake, lake to change logs, and change logs to marts."""

from pyspark.sql import DataFrame, SparkSession

from changelake.plans.ingest.load import ingest
from changelake.plans.models.build import build_marts
from changelake.plans.models.marts import PRODUCT_SALES
from changelake.sources.dataset import LOGS, open_warehouse, read_lake, stream_table
from changelake.sources.lake import FolderLake, Lake
from changelake.sources.warehouse import Warehouse
from changelake.streaming.landing import LandingWriter
from changelake.tables import INGEST_LOG, TOPIC_RECORDS


def catch_up(
    records: DataFrame, archive: Lake, lake_dir: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Land pending records, ingest all unprocessed files from ``archive`` and ``lake_dir``, and rebuild the marts.

    New file names sort after all archived ones regardless of the system clock, so they are ingested last.
    """
    spark = warehouse.spark
    LandingWriter(spark, lake_dir, after=archive.last_written_at()).start(
        records, every=None
    ).awaitTermination()
    ingest(archive + FolderLake(spark, lake_dir), warehouse)
    return build_marts(warehouse)


def topics_to_product_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the backlog in the topics and the lake, and return the product sales mart."""
    warehouse = open_warehouse(spark, data_dir, output, INGEST_LOG, *LOGS)
    records = stream_table(spark, data_dir, TOPIC_RECORDS)
    return catch_up(
        records, read_lake(spark, data_dir), warehouse.folder / "lake", warehouse
    )[PRODUCT_SALES]
