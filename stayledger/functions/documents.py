"""Parsers for JSON that usually, but not always, matches a known schema.

`from_json` is fast, but cannot recover from a type mismatch or distinguish a missing key from a
null. VARIANT handles both at several times the cost, so it is used only for the few documents
that need it. Both ignore trailing content after the first JSON value, so the text is parsed as
`[text, sentinel]`; finding the sentinel at index 1 confirms that it is one complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.barriers import evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A VARIANT value is limited to 128 MiB and is less than four times the size of its JSON text.
ALWAYS_FITTING_BYTES = 32 << 20
_SENTINEL_KEY = "end_of_wrapped_document"


def _wrap_with_sentinel(text: Column | str) -> Column:
    return F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def parse_json_strict(text: Column | str, fields: str) -> Column:
    """Parse a JSON object as a struct of `fields`; return null on bad JSON or a type mismatch."""
    schema = (
        f"values array<struct<{fields}, {_SENTINEL_KEY}: boolean>>, rejected string"
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "rejected"}

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["rejected"].isNull() & F.get(parsed["values"], 1)[_SENTINEL_KEY]
        )
        return F.when(is_valid, parsed["values"][0].dropFields(_SENTINEL_KEY))

    return evaluate_once(
        F.from_json(_wrap_with_sentinel(text), schema, options), unwrap
    )


def parse_json_variant(text: Column | str) -> Column:
    """Parse JSON as VARIANT; return null unless the text is exactly one valid value."""

    def unwrap(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, f"$.values[1].{_SENTINEL_KEY}", "boolean")
        return F.when(is_valid, F.try_variant_get(parsed, "$.values[0]", "variant"))

    return evaluate_once(F.try_parse_json(_wrap_with_sentinel(text)), unwrap)


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse a JSON object as a struct of `fields`, nulling only the values of the wrong type."""
    return F.coalesce(
        parse_json_strict(text, fields),
        F.try_variant_get(parse_json_variant(text), "$", f"struct<{fields}>"),
    )


def parse_large_json_object(text: str, fields: str, label: str) -> Column:
    """Like `parse_json_object`, but raise an error if parsing may have failed due to size alone.

    The error message identifies the row by its `label` column.
    """
    error_message = F.concat(
        F.lit(f"The {text} of {label} "), label, F.lit(" is too large to read")
    )
    is_large = F.octet_length(text) > ALWAYS_FITTING_BYTES
    return F.coalesce(
        parse_json_object(text, fields), F.when(is_large, F.raise_error(error_message))
    )


def as_number(value: Column) -> Column:
    """Cast a VARIANT number to double; return null for strings and booleans instead of coercing."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
