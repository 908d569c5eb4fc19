"""Spreadsheet-compatible CSV: UTF-8, a header row, doubled quotes, and plain number and timestamp formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changelake.functions.money import to_money_decimal

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Roughly the row limit of a single worksheet.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as numbered part files, each with a header. Reading them in name order preserves row order.

    Doubles are treated as monetary amounts and written with two decimals to avoid scientific notation.
    Nulls and empty strings are both written as empty fields.
    """
    money_columns = {
        name: to_money_decimal(name) for name, dtype in df.dtypes if dtype == "double"
    }
    df.withColumns(money_columns).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a CSV export. Booleans are case-insensitive; a mismatched header or malformed row fails the read."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
