"""Customer activity, repeat purchase and retention metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_diff,
    desc,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    try_divide,
    when,
)

from changelake.functions.money import to_money_decimal, sum_or_zero
from changelake.functions.times import week_start
from changelake.operators.latest import top_overall
from changelake.operators.trailing import aggregate_trailing_days
from changelake.plans.models.marts import aggregate_orders_by_user, user_summary
from changelake.plans.models.staging import read_staging_view
from changelake.tables import ORDERS, USERS

BUYER_WINDOW_DAYS = (1, 7, 28)
# 2^14 registers per sketch give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def get_top_repeat_customers(user_mart: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` users by lifetime value among those with more than one order."""
    top_customers = top_overall(
        user_mart.filter("is_repeat_customer"),
        [desc("lifetime_value"), asc("user_id")],
        n,
        "place",
    )
    return top_customers.select(
        "place", "user_id", "full_name", "email", "total_orders", "lifetime_value"
    )


def compute_kpis(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a single row of KPIs. Totals cover all orders; rates cover only users present in ``users``."""
    is_known_user = col("known")
    total_orders = col("total_orders")
    return (
        users.select("user_id", lit(True).alias("known"))
        .join(aggregate_orders_by_user(orders), "user_id", "full")
        .agg(
            sum_or_zero("lifetime_value").cast("double").alias("total_revenue"),
            sum_or_zero(total_orders).alias("total_orders"),
            count_if(is_known_user).alias("user_count"),
            count_if(is_known_user & (total_orders > 0)).alias("buyer_count"),
            count_if(is_known_user & (total_orders > 1)).alias("repeat_count"),
        )
        .withColumns(
            {
                "repeat_rate": try_divide("repeat_count", "user_count"),
                "repeat_rate_buyers": try_divide("repeat_count", "buyer_count"),
            }
        )
    )


def build_weekly_cohorts(orders: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by the week of each user's first order.

    Orders are aggregated by user and week first, so both windows have at most one row per week in each partition.
    """
    week_offset = (date_diff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_offset")
    cohort_activity = (
        orders.dropna(subset=["order_id", "user_id", "created_at"])
        .groupBy("user_id", week_start(col("created_at")).alias("week"))
        .agg(F.sum(to_money_decimal("total_amount")).alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(
            count("*").alias("active_users"),
            sum_or_zero("revenue").cast("double").alias("revenue"),
        )
        .withColumn("cohort_size", first("active_users").over(cohort_window))
    )
    retention = (col("active_users") / col("cohort_size")).alias("retention")
    return cohort_activity.select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        retention,
        "revenue",
    )


def estimate_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers over trailing 1-, 7- and 28-day windows using daily HyperLogLog sketches."""
    daily_sketches = (
        orders.dropna(subset=["user_id", "created_at"])
        .groupBy(col("created_at").cast("date").alias("order_date"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("buyers"),
        )
    )

    def estimate_trailing_buyers(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("buyers")))
        )

    return aggregate_trailing_days(
        daily_sketches,
        "order_date",
        max(BUYER_WINDOW_DAYS),
        order_rows=min_by("orders", "age"),
        **{
            f"buyers_{days}d": estimate_trailing_buyers(days)
            for days in BUYER_WINDOW_DAYS
        },
    )


def bi_top_repeat_customers(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the repeat customers with the highest lifetime value."""
    users = read_staging_view(spark, data_dir, USERS)
    orders = read_staging_view(spark, data_dir, ORDERS)
    return get_top_repeat_customers(user_summary(users, orders), n)


def bi_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard KPIs: total revenue, total orders and repeat purchase rate."""
    return compute_kpis(
        read_staging_view(spark, data_dir, USERS),
        read_staging_view(spark, data_dir, ORDERS),
    )


def repurchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for each cohort of first-time buyers."""
    return build_weekly_cohorts(read_staging_view(spark, data_dir, ORDERS))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts over trailing 1-, 7- and 28-day windows."""
    return estimate_distinct_buyers(read_staging_view(spark, data_dir, ORDERS))
