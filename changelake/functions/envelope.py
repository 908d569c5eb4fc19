"""Parse CDC envelopes: ``{"before": row, "after": row, "source": {..}, "op": .., "ts_ms": ..}``.

Row images are parsed with their table's fixed schema: unknown fields are dropped and missing fields are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, json_object_keys, lit, when

from changelake.functions.strict_json import with_parsed_json
from changelake.functions.times import from_micros
from changelake.tables import SOURCE_TABLES, TIMESTAMP_TYPE, SourceTable

# Values of the ``op`` column.
SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"
# Values of the ``kind`` column.
EVENT = "event"
NO_ROW = "no_row"
MALFORMED = "malformed"
BLANK = "blank"

WHITESPACE_CHARS = " \t\r"
RAW_IMAGES_SCHEMA = "before string, after string"
EMPTY_ROW = "{}"


def envelope_schema(tables: Sequence[SourceTable]) -> str:
    """Build an envelope DDL schema that covers all of ``tables``. Row timestamps are encoded as epoch microseconds."""
    column_types = {
        name: "bigint" if dtype == TIMESTAMP_TYPE else dtype
        for table in tables
        for name, dtype in table.types.items()
    }
    row_schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return f"before struct<{row_schema}>, after struct<{row_schema}>, op string, ts_ms bigint, source struct<ts_ms bigint>"


def parse_envelopes(
    df: DataFrame, text: str, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Parse column ``text`` and add ``kind``, ``before``, ``after``, ``image``, ``op``, ``ts_ms`` and ``commit_ms``.

    ``kind`` classifies each line as an event, an envelope without a row image, malformed or blank. ``before``
    and ``after`` are null if missing or empty. ``image`` is the after image, falling back to the before image
    when there is none, as in a delete.

    A single typed parse handles almost all lines. It cannot distinguish malformed JSON from a type mismatch,
    or an empty row from an all-null row, so only those ambiguous lines are parsed again.
    """

    def is_missing_key(side: str) -> str:
        keys = ", ".join(f"__typed.value.{side}.{table.key}" for table in tables)
        return f"(__typed.value.{side} is not null and coalesce({keys}) is null)"

    def null_if_empty(side: str) -> str:
        return f"if(__plain.value.{side} <=> '{EMPTY_ROW}', null, __typed.value.{side})"

    needs_reparse = F.expr(
        f"not __typed.clean or {is_missing_key('before')} or {is_missing_key('after')}"
    )
    parsed_df = with_parsed_json(df, "__typed", col(text), envelope_schema(tables))
    parsed_df = with_parsed_json(
        parsed_df, "__plain", when(needs_reparse, col(text)), RAW_IMAGES_SCHEMA
    )

    is_object = "__typed.clean or __plain.clean"
    field_exprs = {
        "before": null_if_empty("before"),
        "after": null_if_empty("after"),
        "image": f"coalesce({null_if_empty('after')}, __typed.value.before)",
        "op": "__typed.value.op",
        "ts_ms": "__typed.value.ts_ms",
        "commit_ms": "__typed.value.source.ts_ms",
    }
    envelope_cols = {
        name: F.expr(f"if({is_object}, {expr}, null)")
        for name, expr in field_exprs.items()
    }
    envelope_cols["kind"] = (
        when(envelope_cols["image"].isNotNull(), EVENT)
        .when(F.expr(is_object), NO_ROW)
        .when(unpadded(col(text)) == "", BLANK)
        .otherwise(MALFORMED)
    )
    return parsed_df.withColumns(envelope_cols).drop("__typed", "__plain")


def unpadded(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE_CHARS))


def is_event() -> Column:
    return col("kind") == EVENT


def is_rejected() -> Column:
    """Return whether a line should be quarantined because it is malformed or has no row image."""
    return col("kind").isin(MALFORMED, NO_ROW)


def to_change_rows(
    events_df: DataFrame, table: SourceTable, *passthrough_cols: Column | str
) -> DataFrame:
    """Project a table's events to its change log schema: ``passthrough_cols``, typed columns, then CDC metadata."""
    data_cols = [
        (
            from_micros(col(f"image.{name}")).alias(name)
            if dtype == TIMESTAMP_TYPE
            else f"image.{name}"
        )
        for name, dtype in table.types.items()
    ]
    metadata_exprs = (
        "op as __op",
        "ts_ms as __ts_ms",
        f"op <=> '{DELETE}' as __deleted",
    )
    return events_df.select(*passthrough_cols, *data_cols, *map(F.expr, metadata_exprs))


def with_field_names(df: DataFrame, text: str) -> DataFrame:
    """Filter to change events and add ``ts_ms`` and ``fields``, the field names present in the row image."""
    after = col("__plain.value.after")
    image = when(after != EMPTY_ROW, after).otherwise(col("__plain.value.before"))
    return (
        with_parsed_json(df, "__plain", col(text), f"{RAW_IMAGES_SCHEMA}, ts_ms bigint")
        .filter(col("__plain.clean") & image.isNotNull())
        .withColumns(
            {"ts_ms": col("__plain.value.ts_ms"), "fields": json_object_keys(image)}
        )
        .drop("__plain")
    )
