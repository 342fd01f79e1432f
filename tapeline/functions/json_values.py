"""Strict JSON parsing on top of Spark's lenient parser."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Randomized so that it cannot collide with a field name in the input.
_END_SENTINEL = f"end_{uuid.uuid4().hex[:16]}"

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Column that holds the JSON fields not declared in the table schema.
OTHER_FIELDS = "other_fields"


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def with_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column. The single-element explode stops the optimizer from inlining it into later filters."""
    return rows.select("*", explode(array(value)).alias(name))


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON value in valid UTF-8.

    A type mismatch nulls only the affected field. If an array element has the wrong structure, the
    whole array is null; use ``parse_array_lenient`` to recover the other elements.

    ``from_json`` ignores trailing content, so a null and an end sentinel are appended to the text and
    their positions are checked after parsing. It also tolerates syntax errors just like type mismatches,
    so the few records it flags as corrupt are reparsed with a strict parser.
    """

    def validate_and_unwrap(parsed: Column) -> Column:
        wrapper = parsed["box"]
        corrupt_record = parsed["flawed"]
        is_complete = (size(wrapper) == 2) & get(wrapper, 1).isNull()
        strict_sentinel = try_variant_get(
            try_parse_json(corrupt_record), f"$.{_END_SENTINEL}", "int"
        )
        sentinel = when(corrupt_record.isNull(), parsed[_END_SENTINEL]).otherwise(
            strict_sentinel
        )
        return when(is_complete & sentinel.isNotNull(), get(wrapper, 0))

    wrapped_json = try_validate_utf8(
        concat(lit('{"box":['), text, lit(f',null],"{_END_SENTINEL}":1}}'))
    )
    return once(
        from_json(
            wrapped_json,
            f"box array<{schema}>, {_END_SENTINEL} int, flawed string",
            _OPTIONS,
        ),
        validate_and_unwrap,
    )


def parse_array_lenient(
    text: Column, element_schema: str, field: str | None = None
) -> Column:
    """Parse the JSON array in ``text``, or in its ``field``, nulling elements with the wrong structure.

    Elements are parsed individually, which is slow. Use as a fallback when ``parse_json_strict`` fails.
    """
    # Elements are first read as strings, so mark JSON-like string values to tell them from real arrays and objects.
    text = regexp_replace(text, r'"(?=\s*[\[{])', '"?')
    raw_elements = (
        parse_json_strict(text, f"struct<{field} array<string>>")[field]
        if field
        else parse_json_strict(text, "array<string>")
    )
    return transform(raw_elements, lambda item: from_json(item, element_schema))


def mark_quoted_strings(text: Column) -> Column:
    """Prefix every string in the JSON text with a space, so that "7" and 7 differ when read as strings."""
    return replace(text, lit('"'), lit('" '))


def parse_unquoted_integer(value: Column) -> Column:
    """Parse a value from ``mark_quoted_strings`` output as an integer, or null if it is quoted or fractional."""
    return when(~value.startswith(" "), value.try_cast("bigint"))


def quote_numeric_field(text: Column, field: str) -> Column:
    """Quote numeric values of ``field`` in the JSON text so that the parser preserves their exact digits."""
    return regexp_replace(
        text, rf'("{field}"\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])', '$1"$2"'
    )


def extract_unknown_fields(fields: Column, known_keys: Iterable[str]) -> Column:
    """Return the variant map entries not in ``known_keys``, each as a ``key`` and a ``value`` (``kind``, ``text``).

    ``kind`` is the inferred type: 'boolean', 'bigint', 'double', 'string' (also used for arrays and objects),
    or null for a null value. JSON allows duplicate keys; the first occurrence is kept.
    """
    type_mapping = {
        "VOID": None,
        "BOOLEAN": "boolean",
        "BIGINT": "bigint",
        "DECIMAL": "double",
        "DOUBLE": "double",
    }

    def to_typed_entry(entry: Column) -> Column:
        json_type = substring_index(schema_of_variant(entry["value"]), "(", 1)
        inferred_type = lit("string")
        for variant_type, sql_type in type_mapping.items():
            inferred_type = when(
                coalesce(json_type, lit("VOID")) == variant_type, sql_type
            ).otherwise(inferred_type)
        value = struct(
            inferred_type.alias("kind"), entry["value"].cast("string").alias("text")
        )
        return struct(entry["key"].alias("key"), value.alias("value"))

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )

    unknown_entries = F.filter(
        map_entries(fields), lambda entry: ~entry["key"].isin(*known_keys)
    )
    return transform(once(unknown_entries, deduplicate_keys), to_typed_entry)
