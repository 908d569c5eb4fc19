"""Definitions of the shop's five source tables, and the fixed schemas of the related datasets."""

from dataclasses import dataclass

TIMESTAMP_TYPE = "timestamp_ntz"

# Row versions are ordered by capture time. An insert and its first update often share a
# millisecond, so the load sequence number breaks ties.
VERSION_ORDER_COLUMNS = ("__ts_ms", "__seq")

# Order statuses: the normal lifecycle in sequence, followed by cancellation.
STATUS_FLOW = ("CREATED", "PAID", "SHIPPED", "DELIVERED")
CANCELLED = "CANCELLED"
STATUSES = (*STATUS_FLOW, CANCELLED)
OPEN_STATUSES = STATUS_FLOW[:-1]


@dataclass(frozen=True)
class SourceTable:
    """A CDC source table. ``schema`` lists its columns as DDL, with the primary key first."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def log(self) -> str:
        """Name of the append-only log that holds one row per loaded change."""
        return f"{self.name}_raw"

    @property
    def log_schema(self) -> str:
        return f"__seq bigint, {self.schema}, __op string, __ts_ms bigint, __deleted boolean"

    @property
    def view(self) -> str:
        """Name of the staging view that shows the latest version of each row."""
        return f"stg_{self.name}"


USERS = SourceTable(
    "users",
    f"user_id bigint, email string, full_name string, signup_at {TIMESTAMP_TYPE}, updated_at {TIMESTAMP_TYPE}",
)
PRODUCTS = SourceTable(
    "products",
    f"product_id bigint, sku string, name string, category string, price double, created_at {TIMESTAMP_TYPE}, updated_at {TIMESTAMP_TYPE}",
)
INVENTORY = SourceTable(
    "inventory", f"product_id bigint, quantity bigint, updated_at {TIMESTAMP_TYPE}"
)
ORDERS = SourceTable(
    "orders",
    f"order_id bigint, user_id bigint, status string, total_amount double, created_at {TIMESTAMP_TYPE}, updated_at {TIMESTAMP_TYPE}",
)
ORDER_ITEMS = SourceTable(
    "order_items",
    f"order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double, created_at {TIMESTAMP_TYPE}",
)

# In load order: parent tables come before their child tables.
SOURCE_TABLES = (USERS, PRODUCTS, INVENTORY, ORDERS, ORDER_ITEMS)

TOPIC_RECORDS = "topic_records"
LAKE_OBJECTS = "lake_objects"
INGEST_LOG = "ingest_log"
LATENCY_LOG = "latency_log"
TEST_RUNS = "test_runs"
QUARANTINE = "quarantine"

SCHEMAS = {
    **{table.log: table.log_schema for table in SOURCE_TABLES},
    TOPIC_RECORDS: (
        f"topic string, partition_id bigint, record_offset bigint, record_ts {TIMESTAMP_TYPE}, "
        "record_key string, record_value string"
    ),
    LAKE_OBJECTS: f"object_name string, uploaded_at {TIMESTAMP_TYPE}, content string",
    INGEST_LOG: f"object_name string, loaded_at {TIMESTAMP_TYPE}",
    LATENCY_LOG: (
        f"run_ts {TIMESTAMP_TYPE}, table_name string, event_count bigint, "
        "avg_latency_seconds double, max_latency_seconds double, p95_latency_seconds double"
    ),
    TEST_RUNS: f"run_ts {TIMESTAMP_TYPE}, results_json string",
    QUARANTINE: "object_name string, line_no bigint, table_name string, reason string, line string",
}
