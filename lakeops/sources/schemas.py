"""Declared table schemas written as ``name type, ...`` with flat Spark SQL types."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def declared(columns: str) -> T.StructType:
    """``StructType`` for ``"a string, b bigint"``; all fields nullable. No session needed."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.lower()], True))
    return T.StructType(fields)
