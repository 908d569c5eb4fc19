"""Product and price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, try_divide

from changelake.functions.money import to_money_decimal
from changelake.functions.times import from_millis
from changelake.operators.as_of import as_of_join
from changelake.operators.latest import live
from changelake.operators.periods import attribute_periods
from changelake.operators.timeline import with_lag_values
from changelake.plans.models.staging import build_staging_view
from changelake.sources.dataset import open_output, read_table
from changelake.tables import ORDER_ITEMS, PRODUCTS, VERSION_ORDER_COLUMNS

PRODUCT_HISTORY = "products_history"
PRODUCT_ATTRIBUTES = ("sku", "name", "category", "price")


def build_product_history(products_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, one row per validity period. Deleted products have no current row."""
    periods = attribute_periods(products_log, "product_id", PRODUCT_ATTRIBUTES)
    return periods.withColumn("is_current", isnull("valid_to"))


def find_price_changes(products_log: DataFrame) -> DataFrame:
    """Return the changes where a product's price differs from its previous price."""
    prices = live(products_log).dropna(subset=["product_id", "price", "__ts_ms"])
    return (
        with_lag_values(
            prices, ["product_id"], VERSION_ORDER_COLUMNS, old_price=col("price")
        )
        .filter("price <> old_price")
        .select(
            "__seq",
            "product_id",
            from_millis(col("__ts_ms")).alias("changed_at"),
            "old_price",
            col("price").alias("new_price"),
            try_divide("price", "old_price").alias("price_ratio"),
        )
    )


def join_list_prices(items_log: DataFrame, products_log: DataFrame) -> DataFrame:
    """Join each current order item to its product's list price as of the item's creation time."""
    items = build_staging_view(items_log, ORDER_ITEMS).select(
        "order_item_id", "product_id", "created_at", "unit_price"
    )
    prices = (
        live(products_log)
        .dropna(subset="price")
        .select("product_id", "updated_at", "__seq", "price")
    )
    sizing_keys = items_log.select("product_id").union(
        products_log.select("product_id")
    )
    return as_of_join(
        items,
        prices,
        ["product_id"],
        "created_at",
        ["updated_at", "__seq"],
        sized_by=sizing_keys,
    ).select(
        *items.columns,
        col("price").alias("list_price"),
        (to_money_decimal("unit_price") != to_money_decimal("price")).alias("off_list")
    )


def products_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 product dimension: one row per period of unchanged attributes."""
    versions = build_product_history(read_table(spark, data_dir, PRODUCTS.log))
    return open_output(spark, output).replace(PRODUCT_HISTORY, versions)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price change with the old price, the new price and their ratio."""
    return find_price_changes(read_table(spark, data_dir, PRODUCTS.log))


def item_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order item to the list price at the time of sale, and flag items sold at a different price."""
    items_log = read_table(spark, data_dir, ORDER_ITEMS.log)
    products_log = read_table(spark, data_dir, PRODUCTS.log)
    return join_list_prices(items_log, products_log)
