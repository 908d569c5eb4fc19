"""Export each order with its customer and items as a nested JSON document for downstream systems.

The five change logs advance independently, so a batch boundary can leave an order without its user or some items.
Incomplete orders are quarantined with a reason and included in a later export once complete.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    isnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from changelake.errors import VerificationError
from changelake.functions.money import to_money_decimal, item_amount
from changelake.functions.per_table import union_all
from changelake.operators.lookup import lookup_join
from changelake.plans.models.export import CURRENT, NEXT, replacing_export
from changelake.plans.models.staging import build_staging_view
from changelake.plans.quality.checks import TOLERANCE_CENTS
from changelake.session import cached
from changelake.sources.dataset import open_output, read_logs
from changelake.sources.files import Folder
from changelake.sources.warehouse import Warehouse
from changelake.tables import ORDER_ITEMS, ORDERS, PRODUCTS, USERS, SourceTable

DOCUMENTS = "order_documents"
HELD_BACK = "orders_held_back"
ORDER_FIELDS = ("order_id", "status", "total_amount", "created_at")
ITEM_FIELDS = (
    "order_item_id",
    "product_id",
    "quantity",
    "unit_price",
    "sku",
    "product_name",
)
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": False,
    "lineSep": "\n",
}


def enrich_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product SKU and name to each item. ``has_product`` is null if no product matches."""
    product_lookup = products.selectExpr(
        "product_id", "sku", "name as product_name", "true as has_product"
    )
    return lookup_join(
        items.dropna(subset="order_id"), product_lookup, "product_id", "left"
    ).drop("created_at")


def validate_orders(orders: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order with its customer and the first validation failure as ``reason`` (null if valid)."""
    item_totals = items.groupBy("order_id").agg(
        bool_or(isnull("has_product")).alias("lacks_product"),
        bool_or(item_amount().isNull()).alias("lacks_amount"),
        F.sum(item_amount()).alias("items_total"),
    )
    reason = (
        when(isnull("has_user"), "missing_user")
        .when(isnull("lacks_product"), "no_items")
        .when(col("lacks_product"), "missing_product")
        .when(col("lacks_amount"), "missing_item_amount")
        .when(isnull("total_amount"), "missing_total")
        .when(
            F.abs(to_money_decimal("total_amount") - col("items_total")) * 100
            > TOLERANCE_CENTS,
            "total_mismatch",
        )
    )
    customers = users.selectExpr("user_id", "full_name", "true as has_user")
    return lookup_join(
        orders.join(item_totals, "order_id", "left"), customers, "user_id", "left"
    ).select(
        *ORDER_FIELDS,
        struct("user_id", "full_name").alias("customer"),
        reason.alias("reason"),
    )


def nest_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's items as an array sorted by id. Items of other orders are filtered out before aggregation."""
    items_by_order = (
        items.join(orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list(struct(*ITEM_FIELDS))).alias("items"))
    )
    return orders.join(items_by_order, "order_id")


def verify_order_coverage(orders: DataFrame, *outputs: DataFrame) -> None:
    """Raise unless the outputs together contain every order exactly once and no unexpected orders."""
    signed_ids = [
        orders.selectExpr("order_id", "1 as due"),
        *(df.selectExpr("order_id", "-1 as due") for df in outputs),
    ]
    if (
        mismatch := union_all(signed_ids)
        .groupBy("order_id")
        .agg(F.sum("due").alias("due"))
        .filter("due <> 0")
        .first()
    ):
        raise VerificationError(
            f"order {mismatch.order_id} is not exported or held back exactly once"
        )


def export_orders(
    logs: Mapping[SourceTable, DataFrame], warehouse: Warehouse, export_dir: str
) -> DataFrame:
    """Overwrite the export with the complete orders, quarantine the rest, and read back the exported documents.

    Deletes are applied. Each document is one JSON line, so an order's items must fit in a single task's memory.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, export_dir)
    staging = {
        table: build_staging_view(log, table, apply_deletes=True).dropna(
            subset=table.key
        )
        for table, log in logs.items()
    }
    with (
        cached(enrich_items(staging[ORDER_ITEMS], staging[PRODUCTS])) as items,
        cached(validate_orders(staging[ORDERS], staging[USERS], items)) as orders,
        replacing_export(folder) as temp_dir,
    ):
        quarantined = warehouse.replace(
            HELD_BACK, orders.dropna(subset="reason").select(*ORDER_FIELDS, "reason")
        )
        documents = nest_order_items(
            orders.filter("reason is null").drop("reason"), items
        )
        documents.write.options(**JSON_OPTIONS).json(
            temp_path := folder / f"{temp_dir}/{NEXT}"
        )
        reader = spark.read.schema(documents.schema).options(
            **JSON_OPTIONS, mode="FAILFAST"
        )
        verify_order_coverage(staging[ORDERS], reader.json(temp_path), quarantined)
    return reader.json(folder / CURRENT)


def export_order_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each complete order as a nested JSON document and return the export flattened to one row per item."""
    warehouse = open_output(spark, output)
    documents = export_orders(
        read_logs(spark, data_dir), warehouse, warehouse.folder / DOCUMENTS
    )
    exploded = documents.select(
        *ORDER_FIELDS, "customer", posexplode("items").alias("place", "item")
    )
    return exploded.select(
        *ORDER_FIELDS, "customer.*", (col("place") + 1).alias("item_no"), "item.*"
    )
