"""Schema evolution helpers for reading row image fields that are not in the table's fixed schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    lower,
    map_filter,
    schema_of_variant,
    size,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from changelake.functions.envelope import to_change_rows
from changelake.functions.per_table import dispatch_by_table
from changelake.tables import SourceTable

# Supported types for added columns, narrowest first, mapped to the value types they accept.
COLUMN_TYPES = {
    "boolean": ["boolean"],
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "string": ["string"],
}


def with_row_fields(events_df: DataFrame) -> DataFrame:
    """Parse the row image in each event's ``line`` into ``fields``, a map from field name to variant."""
    before, after = (
        try_variant_get("fields", f"$.{side}", "map<string, variant>")
        for side in ("before", "after")
    )
    parsed_df = events_df.withColumn("fields", try_parse_json("line"))
    return parsed_df.withColumn(
        "fields", when(size(after) > 0, after).otherwise(before)
    )


def with_unknown_fields(events_df: DataFrame) -> DataFrame:
    """Apply ``with_row_fields``, keeping only fields that are not in the fixed schema for the event's ``table_name``."""
    unknown_fields = map_filter(
        "fields",
        lambda name, _: ~dispatch_by_table(lambda table: name.isin(table.columns)),
    )
    return with_row_fields(events_df).withColumn("fields", unknown_fields)


def infer_value_type(value: Column) -> Column:
    """Return a ``COLUMN_TYPES`` key, ``nested``, or null for a null. Only integer literals within 64 bits are ``bigint``."""
    variant_type = lower(schema_of_variant(value))
    scalar_type = when(variant_type.isin(*COLUMN_TYPES), variant_type).when(
        variant_type.startswith("decimal"), "double"
    )
    return scalar_type.when(variant_type != "void", "nested")


def to_evolved_change_rows(
    events_df: DataFrame,
    table: SourceTable,
    added_cols: Mapping[str, str],
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Apply ``to_change_rows`` and extract ``added_cols`` from ``fields``. Values of an incompatible type become null."""

    def extract_field(name: str) -> Column:
        value = try_element_at("fields", lit(name))
        is_compatible = infer_value_type(value).isin(COLUMN_TYPES[added_cols[name]])
        return when(is_compatible, try_variant_get(value, "$", added_cols[name])).alias(
            name
        )

    return to_change_rows(
        events_df, table, *passthrough_cols, *map(extract_field, added_cols)
    )
