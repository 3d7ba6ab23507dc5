"""Schema enforcement and evolution for writes into a declared table.

A write must match the table: every column the batch carries has to be a declared
column (names compared ignoring case) with the declared type or one that widens to it
without loss; declared columns the batch lacks become NULL.  Anything else is refused
before a file is written, because plain Parquet would accept the bad append and only
fail later, on read.  Evolution is explicit: ``merge_schema`` widens the declared
schema with the batch's new columns at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types a column may have when the table declares the key type: lossless widenings.
WIDENS_TO = {
    T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType()),
    T.IntegerType(): (T.ByteType(), T.ShortType()),
    T.DoubleType(): (T.FloatType(),),
}


class SchemaMismatch(ValueError):
    """A batch whose columns or types do not fit the table."""


def quoted(name: str) -> str:
    """A column name as expressions need it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def _fits(given: T.DataType, declared: T.DataType) -> bool:
    return given == declared or isinstance(given, T.NullType) or given in WIDENS_TO.get(declared, ())


def conform(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """``batch`` as rows of ``schema``, or ``SchemaMismatch`` when a column is unknown or mistyped."""
    declared = {f.name.lower(): f for f in schema.fields}
    given = {f.name.lower(): f for f in batch.schema.fields}
    unknown = sorted(f.name for k, f in given.items() if k not in declared)
    if unknown:
        raise SchemaMismatch(f"columns not in the table: {', '.join(unknown)}")
    wrong = sorted(f"{given[k].name} {given[k].dataType.simpleString()} (table: {f.dataType.simpleString()})"
                   for k, f in declared.items() if k in given and not _fits(given[k].dataType, f.dataType))
    if wrong:
        raise SchemaMismatch(f"column types differ from the table: {', '.join(wrong)}")
    return batch.select(*[(F.col(quoted(given[k].name)) if k in given else F.lit(None)).cast(f.dataType).alias(f.name)
                          for k, f in declared.items()])


def merge_schema(schema: T.StructType, batch: DataFrame) -> T.StructType:
    """The table schema widened with the batch's new columns, appended in batch order."""
    known = {f.name.lower() for f in schema.fields}
    extra = [T.StructField(f.name, f.dataType, True) for f in batch.schema.fields if f.name.lower() not in known]
    return T.StructType(list(schema.fields) + extra)
