"""JSON-array payloads: one row per object element.

Bodies are parsed on the executors.  A body that is null, truncated, an error
page, followed by other text, or a JSON value other than an array has no elements
and is reported as unparsable; elements that are not objects are skipped, also
strings that hold the text of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.functions.numbers import whole_number


def body_elements(body: Column) -> Column:
    """The elements of a JSON array; null when ``body`` is not exactly one."""
    # The parser stops at the end of a value; inside brackets, text behind it is an error.
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(alone) == 1, F.try_variant_get(F.get(alone, F.lit(0)), "$", "array<variant>"))


def _is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")


def whole_value(value: Column) -> Column:
    """A JSON value as bigint: a number without a fraction (``5``, ``5.0``, ``1e7``) or a
    string of digits; anything else is null."""
    number = F.try_variant_get(value, "$", "double")
    return (F.when(_is_number(value) & (number == F.floor(number)), F.try_variant_get(value, "$", "bigint"))
            .when(F.schema_of_variant(value) == "STRING", whole_number(F.try_variant_get(value, "$", "string"))))


def plain_value(value: Column) -> Column:
    """A JSON value as text: numbers in digits (``1e7`` as ``10000000``), strings without
    their quotes, a JSON null as null."""
    number, text = F.try_variant_get(value, "$", "double"), F.try_variant_get(value, "$", "string")
    fraction = F.regexp_replace(F.try_variant_get(value, "$", "decimal(38,18)").cast("string"), "0+$", "")
    digits = F.when(number == F.floor(number), F.format_string("%.0f", number)).otherwise(F.coalesce(fraction, text))
    return F.when(F.schema_of_variant(value) == "DOUBLE", digits).otherwise(text)


def payload_records(payloads: DataFrame, body_col: str = "body", keep: tuple[str, ...] = (),
                    schema: str = "map<string,variant>") -> DataFrame:
    """``(*keep, record_pos, record)`` per object element, read as ``schema``.

    ``record_pos`` is the element's 0-based position in its array.
    """
    exploded = payloads.select(*keep, F.posexplode(body_elements(F.col(body_col)))
                               .alias("record_pos", "_element"))
    return (exploded.where(F.schema_of_variant("_element").startswith("OBJECT"))
            .select(*keep, "record_pos", F.try_variant_get("_element", "$", schema).alias("record")))


def is_json_array(body: Column) -> Column:
    return body_elements(body).isNotNull()
