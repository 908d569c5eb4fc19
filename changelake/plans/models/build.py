"""Build the staging views and marts from a warehouse's change logs.

Logs, staging views and marts are all registered as temporary views under their own names.
"""

import logging
from collections.abc import Callable, Collection
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from changelake.errors import BuildError
from changelake.functions.money import to_money_decimal, sum_or_zero
from changelake.functions.per_table import union_all
from changelake.plans.models import marts
from changelake.plans.models.staging import build_staging_view
from changelake.session import cached, map_in_parallel, create_local_df
from changelake.sources.dataset import LOGS, open_warehouse
from changelake.sources.warehouse import Warehouse
from changelake.tables import (
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SOURCE_TABLES,
    USERS,
    SourceTable,
)

logger = logging.getLogger(__name__)

SUCCESS = "success"
ERROR = "error"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Mart:
    """A table that ``define`` computes from the staging views named in ``inputs``."""

    name: str
    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    revenue_column: str


MARTS = (
    Mart(marts.DAILY_SALES, marts.daily_sales, (ORDERS.view,), "revenue"),
    Mart(
        marts.PRODUCT_SALES,
        marts.product_sales,
        (ORDER_ITEMS.view, PRODUCTS.view, INVENTORY.view),
        "revenue",
    ),
    Mart(
        marts.USER_SUMMARY,
        marts.user_summary,
        (USERS.view, ORDERS.view),
        "lifetime_value",
    ),
)

# Staging columns required by the marts and data tests.
MODEL_COLUMNS = {
    USERS: ("user_id", "email", "full_name"),
    PRODUCTS: ("product_id", "sku", "name", "category"),
    INVENTORY: ("product_id", "quantity"),
    ORDERS: ("order_id", "user_id", "status", "total_amount", "created_at"),
    ORDER_ITEMS: ("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
}


class ModelBuild:
    """A single build of all models. ``models`` holds the successful ones and ``statuses`` each model's outcome.

    When a model fails, only its downstream models are skipped. Inside a ``with`` block the ``MODEL_COLUMNS``
    of the ``shared`` staging views are cached, so each log is deduplicated once across marts and data tests.
    """

    def __init__(
        self, warehouse: Warehouse, shared: Collection[SourceTable] = SOURCE_TABLES
    ):
        self.warehouse, self._shared = warehouse, shared
        self.models: dict[str, DataFrame] = {}
        self.statuses: dict[str, str] = {}
        self._caches: ExitStack | None = None

    def __enter__(self) -> Self:
        self._caches = ExitStack()
        return self

    def __exit__(self, *_: object) -> None:
        self._caches.close()

    def run(self) -> Self:
        """Register the staging views, then rebuild the marts in parallel."""
        for table in SOURCE_TABLES:
            self._add(table.view, partial(self._staging_view, table))
            if self._caches and table in self._shared and table.view in self.models:
                projected_df = self.models[table.view].select(*MODEL_COLUMNS[table])
                self.models[table.view] = self._caches.enter_context(
                    cached(projected_df)
                )
        map_in_parallel(self.warehouse.spark, self._add_mart, MARTS)
        return self

    @property
    def missing(self) -> list[str]:
        return sorted(
            name for name, status in self.statuses.items() if status != SUCCESS
        )

    def require_complete(self) -> Self:
        if self.missing:
            raise BuildError(f"models not built: {', '.join(self.missing)}")
        return self

    def _staging_view(self, table: SourceTable) -> DataFrame:
        change_log = self.warehouse.read(table.log)
        change_log.createOrReplaceTempView(table.log)
        return build_staging_view(change_log, table)

    def _add_mart(self, mart: Mart) -> None:
        if all(name in self.models for name in mart.inputs):
            views = [self.models[name] for name in mart.inputs]
            self._add(
                mart.name,
                lambda: self.warehouse.replace(mart.name, mart.define(*views)),
            )
        else:
            self.statuses[mart.name] = SKIPPED

    def _add(self, name: str, build_model: Callable[[], DataFrame]) -> None:
        try:
            model = build_model()
        except Exception:
            logger.exception("model %s failed", name)
            self.statuses[name] = ERROR
        else:
            model.createOrReplaceTempView(name)
            self.models[name] = model
            self.statuses[name] = SUCCESS


def build_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild the three marts, raising on failure. Only orders are cached, as no other view feeds multiple marts."""
    with ModelBuild(warehouse, shared=[ORDERS]) as build:
        models = build.run().require_complete().models
    return {mart.name: models[mart.name] for mart in MARTS}


def describe_models(build: ModelBuild) -> DataFrame:
    """Return each model's kind and row count, plus total revenue for marts."""

    def describe(name: str, kind: str, revenue_column: str | None) -> DataFrame:
        revenue = (
            sum_or_zero(to_money_decimal(revenue_column))
            if revenue_column
            else lit(None)
        )
        return build.models[name].agg(
            lit(name).alias("model"),
            lit(kind).alias("kind"),
            count("*").alias("row_count"),
            revenue.cast("double").alias("revenue"),
        )

    view_summaries = [describe(table.view, "view", None) for table in SOURCE_TABLES]
    return union_all(
        view_summaries
        + [describe(mart.name, "table", mart.revenue_column) for mart in MARTS]
    )


def build_warehouse_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the five staging views and three marts, and return a summary of each."""
    with ModelBuild(open_warehouse(spark, data_dir, output, *LOGS)) as build:
        summary = describe_models(build.run().require_complete())
        return create_local_df(spark, summary.collect(), summary.schema)
