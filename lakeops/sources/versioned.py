"""A versioned table on plain Parquet: a version holds the whole table, or only the rows appended to the one before.

Rows live in ``<path>/data/_version=<n>`` folders.  A small commit log records each
version's operation and its ``base``, the last version before it that holds the whole table.
Reading a version means reading the folders from its base up to it, so an append writes
no old row, and no write ever touches a folder a reader is using.  Rewriting whole tables on other
changes suits dimension-sized ones such as the stationery inventory; large keyed
tables use the commit-log layout in ``lakeops.operators.keyed`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.operators.schema import conform, quoted
from lakeops.sources.schemas import declared
from lakeops.sources.tables import table_or_empty

LOG_SCHEMA = declared("version bigint, operation string, base bigint")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.version = self._last_version()

    def _log(self) -> DataFrame:
        return table_or_empty(self.spark, self.log_path, LOG_SCHEMA)

    def _last_version(self) -> int:
        """The last committed version of a table already stored at the path, else -1."""
        last = self._log().agg(F.max("version")).first()[0]
        return -1 if last is None else last

    @property
    def log_path(self) -> str:
        return f"{self.path}/_commits"

    def _base(self, version: int) -> int:
        found = self._log().filter(F.col("version") == version).agg(F.max("base")).first()[0]
        return version if found is None else found

    def _write(self, rows: DataFrame, operation: str, base: int | None) -> int:
        rows = conform(rows, self.schema)
        version = self.version + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/data/_version={version}")
        entry = zip((version, operation, version if base is None else base), LOG_SCHEMA, strict=True)
        (self.spark.range(1, numPartitions=1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in entry])
             .write.mode("append").parquet(self.log_path))
        self.version = version
        return version

    def commit(self, state: DataFrame, operation: str) -> int:
        """Store ``state`` as the whole next version; returns the version number.

        The state must fit the declared schema (see ``conform``); a mismatch is refused
        before anything is written and leaves the table as it was.
        """
        return self._write(state, operation, None)

    def append(self, rows: DataFrame, operation: str = "append") -> int:
        """Store a version that adds ``rows`` to the current one; only they are written.  Refuses what ``commit`` refuses."""
        return self._write(rows, operation, self._base(self.version) if self.version >= 0 else None)

    def evolve(self, schema: StructType) -> None:
        """Widen the declared schema; older versions read the new columns as NULL."""
        self.schema = schema

    def as_of(self, version: int) -> DataFrame:
        """The table exactly as it was after ``version``."""
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/data")
        return rows.filter(F.col("_version").between(self._base(version), version)).select(*[quoted(c) for c in self.schema.fieldNames()])

    def current(self) -> DataFrame:
        return self.as_of(self.version)

    def history(self) -> DataFrame:
        """One row per version: its operation and the table's row count after it."""
        own = self.spark.read.schema(self.schema).parquet(f"{self.path}/data").groupBy("_version").agg(F.count(F.lit(1)).alias("n"))
        log = self._log().select("version", "operation", F.coalesce("base", "version").alias("base"))
        held = log.join(own, F.col("_version").between(F.col("base"), F.col("version")), "left")
        return held.groupBy("version", "operation").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"))
