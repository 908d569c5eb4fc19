"""The data tests that every batch run applies to the staging views and marts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from changelake.errors import DataTestError
from changelake.functions.times import utc_now
from changelake.plans.models.build import ModelBuild
from changelake.plans.quality import checks
from changelake.plans.quality.results import (
    ERROR,
    FAIL,
    PASS,
    TEST_ID_PREFIX,
    Result,
    store_results,
)
from changelake.session import map_in_parallel, create_local_df
from changelake.sources.dataset import LOGS, open_warehouse
from changelake.sources.warehouse import Warehouse
from changelake.tables import STATUSES

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A reusable test rule. ``violations`` takes the model, the column name, and the models listed in ``others``."""

    name: str
    violations: Callable[..., DataFrame]
    others: tuple[str, ...] = ()


@dataclass(frozen=True)
class DataTest:
    """One rule applied to one column of one model."""

    model: str
    column: str
    rule: Rule

    @property
    def name(self) -> str:
        return f"{self.rule.name}_{self.model}_{self.column}"

    @property
    def table(self) -> str:
        """Name of the table that stores the violations from the test's latest run."""
        return f"dq_{self.name}"

    def result(self, failures: int | None) -> Result:
        """Build the result for a violation count. ``None`` means the test could not run."""
        status = ERROR if failures is None else FAIL if failures else PASS
        return Result(f"{TEST_ID_PREFIX}warehouse.{self.name}", status, failures)


UNIQUE = Rule("unique", checks.repeated_values)
NOT_NULL = Rule("not_null", checks.null_rows)
MATCHES_ITEMS = Rule(
    "assert_order_total_matches_items",
    lambda orders, _, items: checks.find_mismatched_totals(orders, items),
    others=("stg_order_items",),
)


def accepted_values(values: Sequence[str]) -> Rule:
    """Build a rule requiring the column to be null or one of ``values``."""
    return Rule("accepted_values", partial(checks.unaccepted_values, accepted=values))


def refers_to(parent: str) -> Rule:
    """Build a foreign key rule requiring non-null values to exist in the same column of the ``parent`` model."""
    return Rule("relationships", checks.orphans, others=(parent,))


type Declarations = Mapping[str, Mapping[str, Sequence[Rule]]]

DECLARED_TESTS: Declarations = {
    "stg_users": {"user_id": [UNIQUE, NOT_NULL]},
    "stg_products": {"product_id": [UNIQUE, NOT_NULL]},
    "stg_inventory": {"product_id": [UNIQUE, NOT_NULL]},
    "stg_orders": {
        "order_id": [UNIQUE, NOT_NULL],
        "user_id": [refers_to("stg_users")],
        "status": [accepted_values(STATUSES)],
        "total_amount": [MATCHES_ITEMS],
    },
    "stg_order_items": {
        "order_item_id": [UNIQUE, NOT_NULL],
        "order_id": [refers_to("stg_orders")],
        "product_id": [refers_to("stg_products")],
    },
    "fct_daily_sales": {"order_date": [UNIQUE, NOT_NULL]},
    "fct_product_sales": {"product_id": [UNIQUE, NOT_NULL]},
    "mart_user_purchase_summary": {"user_id": [UNIQUE, NOT_NULL]},
}


def run_suite(
    warehouse: Warehouse,
    models: Mapping[str, DataFrame],
    run_ts: datetime | None = None,
    declarations: Declarations = DECLARED_TESTS,
) -> dict[DataTest, Result]:
    """Run all declared tests in parallel, overwrite their violation tables, and store the results for the quality gate.

    A test that cannot run, for example because its model is missing, is recorded as an error and does not stop others.
    """
    tests = [
        DataTest(model, column, rule)
        for model, columns in declarations.items()
        for column, rules in columns.items()
        for rule in rules
    ]

    def run_test(test: DataTest) -> Result:
        try:
            model, *related_models = (
                models[name] for name in (test.model, *test.rule.others)
            )
            violations = test.rule.violations(model, test.column, *related_models)
            observation = Observation()
            warehouse.replace(
                test.table, violations.observe(observation, count("*").alias("rows"))
            )
            return test.result(observation.get["rows"])
        except Exception:
            logger.exception("test %s could not run", test.name)
            return test.result(None)

    results = dict(
        zip(tests, map_in_parallel(warehouse.spark, run_test, tests), strict=True)
    )
    store_results(warehouse, run_ts or utc_now(), results.values())
    return results


def require_passed(results: Mapping[DataTest, Result]) -> None:
    """Raise an error listing any tests that failed or could not run."""
    if failed := [
        test.name for test, result in results.items() if result.status != PASS
    ]:
        raise DataTestError(
            f"{len(failed)} of {len(results)} data tests did not pass: {', '.join(failed)}"
        )


def run_data_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the models, run the 21 declared data tests, and store each test's violations."""
    warehouse = open_warehouse(spark, data_dir, output, *LOGS)
    with ModelBuild(warehouse) as build:
        results = run_suite(warehouse, build.run().models)
    rows = [
        (test.model, test.column, test.rule.name, result.failures, result.status)
        for test, result in results.items()
    ]
    return create_local_df(
        spark,
        rows,
        "model string, column_name string, test string, failures bigint, status string",
    )
