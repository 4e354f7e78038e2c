"""Column expressions for traversing JSON of arbitrary schema and size.

Spark's variant type is limited to 128 MiB and rejects duplicate keys, so values are kept as strings
and parsed one level at a time. The parser returns nested values as JSON text and strings without
their quotes. To distinguish the two, every string in a record is first prefixed with a marker.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    regexp_replace,
    substr,
    try_element_at,
    when,
)

from ratewright.llm.frames import let

_MARKER = "'"
_STRING_REMAINDER_PATTERN = r'(?s)((?:[^"\\]++|\\.)*+"?)'
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false"}


def parse_object(json: Column | str) -> Column:
    """Parse a raw JSON object into a ``fields`` map; null for null, non-object or malformed input."""
    marked_json = regexp_replace(json, f'"{_STRING_REMAINDER_PATTERN}', f'"{_MARKER}$1')
    return from_json(marked_json, "map<string, string>", _JSON_OPTIONS)


def fields(value: Column) -> Column:
    """Parse a nested object into a map with marker-prefixed keys; null for any other value."""
    return from_json(
        when(value.startswith("{"), value), "map<string, string>", _JSON_OPTIONS
    )


def elements(value: Column) -> Column:
    """Parse a nested array into its elements; null for any other value."""
    return from_json(when(value.startswith("["), value), "array<string>", _JSON_OPTIONS)


def get_path(field_map: Column, path: str) -> Column:
    """Return the value at a dot-separated path in a ``fields`` map, or null if it is missing."""
    key, _, subpath = path.partition(".")
    value = try_element_at(field_map, lit(_MARKER + key))
    return get_path(let(value, fields), subpath) if subpath else value


def text(value: Column) -> Column:
    """Return a string's contents, or the JSON text of any other value, with markers removed."""
    unmarked_json = regexp_replace(
        value, f'"{_MARKER}{_STRING_REMAINDER_PATTERN}', '"$1'
    )
    return when(value.startswith(_MARKER), substr(value, lit(2))).otherwise(
        unmarked_json
    )
