"""Maintain product sales incrementally from change batches instead of rebuilding from the full change logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from changelake.functions.money import item_amount, sum_or_zero
from changelake.functions.per_table import union_all
from changelake.operators.latest import live
from changelake.operators.merge import Batch, KeyedTable, id_range_partition_expr
from changelake.plans.models.marts import PRODUCT_SALES
from changelake.session import cached, run_in_parallel
from changelake.tables import INVENTORY, ORDER_ITEMS, PRODUCTS, VERSION_ORDER_COLUMNS

PRODUCT_SOURCES = (ORDER_ITEMS, PRODUCTS, INVENTORY)

# Latest version of each item, so that an update can retract the item's previous contribution.
ITEM_CONTRIBUTIONS = KeyedTable(
    "item_shares", ("order_item_id",), id_range_partition_expr("order_item_id")
)
# Item count per order and product, so that an order counts toward a product until its last such item is retracted.
ORDER_LINES = KeyedTable(
    "order_lines", ("order_id", "product_id"), id_range_partition_expr("order_id")
)
# Running totals, latest details and latest stock per product. Any of these may not have arrived yet.
PRODUCT_TOTALS = KeyedTable(
    "product_totals", ("product_id",), id_range_partition_expr("product_id")
)
PRODUCT_MART = KeyedTable(PRODUCT_SALES, PRODUCT_TOTALS.keys, PRODUCT_TOTALS.split_by)
COUNTERS = ("item_count", "order_count", "quantity_count", "units_sold", "amount_count")
REVENUE_TYPE = "decimal(38,2)"


def apply_product_changes(
    batch: Batch, items: DataFrame, products: DataFrame, inventory: DataFrame
) -> None:
    """Upsert the products affected by new change log rows into the mart. Rows may be late or duplicated.

    Only deltas are aggregated, so a high-volume product's historical items are never rescanned.
    """
    spark = batch.warehouse.spark
    fact_columns = ("order_id", "product_id", "quantity", "unit_price")
    versions = live(items).select(
        "order_item_id", *fact_columns, *VERSION_ORDER_COLUMNS
    )
    contributions = ITEM_CONTRIBUTIONS.keep_latest(
        batch, versions, VERSION_ORDER_COLUMNS
    ).pinned()
    item_changes, products, inventory = (
        contributions.moves(*fact_columns),
        live(products),
        live(inventory),
    )
    affected_ids = (
        union_all(df.select("product_id") for df in (item_changes, products, inventory))
        .dropna()
        .distinct()
    )
    with cached(item_changes), cached(affected_ids):
        line_deltas = item_changes.dropna(subset=ORDER_LINES.keys).select(
            *ORDER_LINES.keys, col("sign").alias("items")
        )
        order_lines, merge_scope = run_in_parallel(
            spark,
            lambda: ORDER_LINES.add(batch, line_deltas).pinned(),
            lambda: PRODUCT_TOTALS.reach(batch, affected_ids),
        )
        updates = [
            _compute_sales_deltas(item_changes),
            order_lines.signed()
            .filter("items > 0")
            .select("product_id", col("sign").cast("bigint").alias("order_count")),
            products.select(
                "product_id",
                struct(*VERSION_ORDER_COLUMNS, "sku", "name", "category").alias(
                    "details"
                ),
            ),
            inventory.select(
                "product_id", struct(*VERSION_ORDER_COLUMNS, "quantity").alias("stock")
            ),
        ]
        with cached(
            _aggregate_by_product(union_all(updates).dropna(subset="product_id"))
        ) as deltas:
            totals = PRODUCT_TOTALS.accumulate(
                batch, deltas, _aggregate_by_product, merge_scope
            ).pinned()
    mart = PRODUCT_MART.upsert(
        batch, as_product_sales(totals.after), replacing=totals.reach
    )
    # Contributions are written last, so a retry affects the same products and redoes whichever of these writes failed.
    run_in_parallel(spark, mart.store, totals.store)
    order_lines.store()
    contributions.store()


def as_product_sales(totals: DataFrame) -> DataFrame:
    """Convert running totals to product mart rows. As in a full rebuild, only known products with sales appear."""
    return totals.filter("details is not null and item_count > 0").select(
        "product_id",
        "details.sku",
        col("details.name").alias("product_name"),
        "details.category",
        "order_count",
        when(col("quantity_count") > 0, col("units_sold")).alias("units_sold"),
        when(col("amount_count") > 0, col("revenue").cast("double")).alias("revenue"),
        col("stock.quantity").alias("current_stock"),
    )


def _compute_sales_deltas(item_changes: DataFrame) -> DataFrame:
    """Compute signed sales deltas, with non-null counts so a sum reverts to null once all its values are retracted."""
    sign = col("sign")
    deltas = {
        "item_count": sign,
        "quantity_count": when(col("quantity").isNotNull(), sign),
        "units_sold": col("quantity") * sign,
        "amount_count": when(item_amount().isNotNull(), sign),
        "revenue": item_amount() * sign.cast("int"),
    }
    return item_changes.select(
        "product_id", *[delta.alias(name) for name, delta in deltas.items()]
    )


def _aggregate_by_product(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_id").agg(
        *[sum_or_zero(name).alias(name) for name in COUNTERS],
        sum_or_zero("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.max("details").alias("details"),
        F.max("stock").alias("stock"),
    )
