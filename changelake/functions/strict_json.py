"""Strict parsing of text that must be exactly one JSON object.

``from_json`` stops after the first value, so it accepts two concatenated objects and silently drops
the second. To detect this, the text is wrapped in an array and followed by a random sentinel.
The sentinel is parsed as the second element only if the text was exactly one complete value.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, explode, expr, from_json, lit, when

END_MARKER = uuid.uuid4().hex
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Add the struct ``output_col``, whose ``value`` holds the ``schema`` fields that could be parsed from ``text``.

    Its ``clean`` flag is true if the text was exactly one JSON object with no type mismatches in those fields.
    """
    wrapped_json = concat(
        lit('{"values":['), text, lit(',{"__end":"' + END_MARKER + '"}]}')
    )
    wrapper_schema = f"values array<struct<{schema}, __end string>>, corrupt string"
    # Skip text without an opening brace: failed parses are slow and blank lines are common.
    parsed = when(
        text.contains("{"), from_json(wrapped_json, wrapper_schema, STRICT_JSON_OPTIONS)
    )
    is_valid = f"{output_col}.corrupt is null and get({output_col}.values, 1).__end <=> '{END_MARKER}'"
    unwrapped = expr(
        f"struct(get({output_col}.values, 0) as value, {is_valid} as clean)"
    )
    # The explode blocks predicate pushdown, which would make each filter parse the JSON again.
    return df.withColumn(output_col, explode(array(parsed))).withColumn(
        output_col, unwrapped
    )
