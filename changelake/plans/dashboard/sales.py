"""Sales metrics over time and by product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    grouping_id,
    lit,
    sequence,
    when,
)

from changelake.functions.money import to_money_decimal, item_amount, sum_or_zero
from changelake.functions.per_table import union_all
from changelake.functions.times import week_start
from changelake.operators.latest import top_overall, top_per_key
from changelake.operators.lookup import lookup_join
from changelake.operators.trailing import aggregate_trailing_days
from changelake.plans.models.marts import daily_sales, aggregate_product_sales
from changelake.plans.models.staging import read_staging_view
from changelake.session import materialize, create_local_df
from changelake.tables import ORDER_ITEMS, ORDERS, PRODUCTS


def compute_revenue_trend(daily_mart: DataFrame) -> DataFrame:
    """Zero-fill missing dates in the daily mart and add a trailing 7-day moving average of revenue."""
    daily_df = daily_mart.dropna(subset="order_date").select(
        "order_date", "order_count", "revenue"
    )
    date_spine = daily_df.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    ).select(explode("days").alias("order_date"), lit(True).alias("in_range"))
    is_current_day = col("age") == 0
    return aggregate_trailing_days(
        union_all([daily_df, date_spine]),
        "order_date",
        length=7,
        order_count=sum_or_zero(when(is_current_day, col("order_count"))),
        revenue=sum_or_zero(when(is_current_day, col("revenue"))),
        revenue_avg_7d=sum_or_zero(to_money_decimal("revenue")).cast("double")
        / count("in_range"),
    )


def get_top_products(product_mart: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by revenue per category, with an overall rank for those in the overall top ``n``."""
    sort_order = [desc_nulls_last("revenue"), asc("product_id")]
    products = product_mart.select("product_id", "product_name", "category", "revenue")
    top_by_category = materialize(
        top_per_key(products, ["category"], sort_order, n, "category_rank")
    )
    overall_ranks = top_overall(top_by_category, sort_order, n, "overall_rank").select(
        "product_id", "overall_rank"
    )
    return top_by_category.join(overall_ranks, "product_id", "left")


def aggregate_weekly_category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales over a cube of category and week. ``level`` distinguishes subtotals from null grouping keys."""
    enriched_items = lookup_join(
        items, products.select("product_id", "category"), "product_id"
    ).withColumns(
        {"week_start": week_start(col("created_at")), "amount": item_amount()}
    )
    measures = {
        "order_count": count_distinct("order_id"),
        "units_sold": F.sum("quantity"),
        "revenue": F.sum("amount").cast("double"),
    }
    grouping_level = lit(["category_week", "category", "week", "total"])[
        grouping_id().cast("int")
    ]
    sales_cube = enriched_items.cube("category", "week_start").agg(
        grouping_level.alias("level"),
        *[measure.alias(name) for name, measure in measures.items()]
    )
    # A cube over empty input has no grand total row, so add a placeholder.
    placeholder_total = create_local_df(
        items.sparkSession, [("total",)], "level string"
    )
    grouped = union_all([sales_cube, placeholder_total]).groupBy(
        "level", "category", "week_start"
    )
    return grouped.agg(*[sum_or_zero(name).alias(name) for name in measures])


def bi_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled daily revenue series with a 7-day moving average."""
    return compute_revenue_trend(
        materialize(daily_sales(read_staging_view(spark, data_dir, ORDERS)))
    )


def bi_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top products by revenue, overall and for each value of the category filter."""
    items = read_staging_view(spark, data_dir, ORDER_ITEMS)
    products = read_staging_view(spark, data_dir, PRODUCTS)
    return get_top_products(aggregate_product_sales(items, products), n)


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales by category, with subtotals and a grand total."""
    return aggregate_weekly_category_sales(
        read_staging_view(spark, data_dir, ORDER_ITEMS),
        read_staging_view(spark, data_dir, PRODUCTS),
    )
