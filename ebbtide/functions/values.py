"""Size and checksum expressions for values and rows.

The *logical size* of a value is the byte length for binary, the UTF-8 length for a string, the JSON
length for a nested value, 8 for any other value and 0 for null. Unlike file size, it does not
depend on encoding or compression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ebbtide.functions.expressions import quoted

FIXED_VALUE_BYTES = 8
DIGEST_BYTES = 32
PAYLOAD_TYPES = (StringType, BinaryType)
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

# By default, to_json truncates timestamps to milliseconds.
_EXACT_JSON = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timeZone', 'UTC')"
)


def get_column_type(schema: StructType, column: str) -> DataType:
    """Return a column's data type. The lookup is case-insensitive, as in Spark."""
    return {field.name.lower(): field.dataType for field in schema}[column.lower()]


def values_at_path(schema: StructType, path: str) -> tuple[str, DataType]:
    """Return SQL for the array of all non-null values at a dotted path, and its element type.

    The path may traverse structs and arrays. Raises ``KeyError`` if it cannot be resolved.
    """
    column, *fields = path.split(".")
    expr = f"array_compact(array({quoted(column)}))"
    dtype = get_column_type(schema, column)
    while fields or isinstance(dtype, ArrayType):
        if isinstance(dtype, ArrayType):
            expr = f"array_compact(flatten({expr}))"
            dtype = dtype.elementType
        elif isinstance(dtype, StructType):
            field = fields.pop(0)
            expr = f"array_compact({expr}.{quoted(field)})"
            dtype = get_column_type(dtype, field)
        else:
            raise KeyError(path)
    return expr, dtype


def _serialize_if_nested(field: StructField) -> str:
    column = quoted(field.name)
    is_nested = isinstance(field.dataType, NESTED_TYPES)
    return f"to_json({column}, {_EXACT_JSON})" if is_nested else column


def _is_variable_length(field: StructField) -> bool:
    return isinstance(field.dataType, PAYLOAD_TYPES + NESTED_TYPES)


def _added(terms: Iterable[str]) -> str:
    return "(" + " + ".join(["0L", *terms]) + ")"


def logical_bytes(fields: Iterable[StructField]) -> str:
    """Compute the logical size of the given fields in a row; pass a schema for the whole row."""
    return _added(
        (
            f"coalesce(octet_length({_serialize_if_nested(field)}), 0)"
            if _is_variable_length(field)
            else f"IF({quoted(field.name)} IS NULL, 0, {FIXED_VALUE_BYTES})"
        )
        for field in fields
    )


def count_non_null(columns: Iterable[str]) -> str:
    """Count a row's non-null values in the given columns."""
    return _added(f"IF({quoted(column)} IS NULL, 0, 1)" for column in columns)


def comparison_key(field: StructField) -> str:
    """Build a compact key for equality comparisons, hashing long values with SHA-256."""
    if not _is_variable_length(field):
        return quoted(field.name)
    raw_bytes = f"CAST({_serialize_if_nested(field)} AS BINARY)"
    return f"IF(length({raw_bytes}) < {DIGEST_BYTES}, {raw_bytes}, unhex(sha2({raw_bytes}, 256)))"


def row_checksum(schema: StructType) -> str:
    """Compute a 64-bit row hash. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    hash_args = (
        f"{_serialize_if_nested(field)}, {quoted(field.name)} IS NULL"
        for field in schema
    )
    return f"xxhash64({', '.join(hash_args)})"
