"""Strict JSON parsing that returns null for malformed input, and serialisation with optional null fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_keys,
    md5,
    schema_of_variant,
    to_json,
    when,
)

from tallymill.columns import ColumnOrName, as_column, bind

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json(column: ColumnOrName, data_type: str) -> Column:
    """Parse a string containing exactly one JSON value of the given type; return null for any other input.

    Unknown fields are ignored and missing fields are null, but a type mismatch rejects the whole
    document. Declare a field as ``variant`` to accept any type, then narrow it with
    :func:`json_integer` or :func:`json_number`.

    ``from_json`` alone ignores trailing content and accepts a single object where an array is expected.
    The input is therefore wrapped between two sentinel keys derived from its own checksum, which it cannot
    forge. The parsed map has exactly those two keys only if the input is a single JSON value.
    """

    def parse_with_sentinels(digest: Column) -> Column:
        wrapped = concat(
            lit('{"items":{"'),
            digest,
            lit('":'),
            column,
            lit(',"/'),
            digest,
            lit('":null}}'),
        )
        parsed = from_json(
            wrapped,
            f"items map<string, {data_type}>, damage string",
            _STRICT_JSON_OPTIONS,
        )
        keys = array(digest, concat(lit("/"), digest))
        return bind(
            parsed,
            lambda x: when(
                x.damage.isNull() & (map_keys(x.items) == keys), x.items[digest]
            ),
        )

    return bind(md5(column), parse_with_sentinels)


def json_integer(variant: ColumnOrName) -> Column:
    """Return the value if it is a JSON integer, otherwise null; "7" and 7.5 are not coerced."""
    return when(
        schema_of_variant(variant) == "BIGINT", as_column(variant).try_cast("bigint")
    )


def json_number(variant: ColumnOrName) -> Column:
    """Return the value if it is a JSON number, otherwise null; "7" and true are not coerced."""
    is_string_or_boolean = schema_of_variant(variant).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, as_column(variant).try_cast("double"))


def format_json(column: ColumnOrName, *, keep_nulls: bool = True) -> Column:
    """Serialise a struct, array or map to a JSON string."""
    return to_json(column, {"ignoreNullFields": "false" if keep_nulls else "true"})
