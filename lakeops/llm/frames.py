"""Small DataFrame helpers the text operators share.

An input may carry any further columns, also ones named like an operator's own.  The
operators therefore work on renamed columns and keep everything else in one struct.
"""

from __future__ import annotations

import os
import sys
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.session import new_work_dir

_PACKAGE = Path(__file__).resolve().parent.parent


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that lost executors cost no rerun of its plan."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **named: str) -> DataFrame:
    """Columns renamed as given (``id="doc_id"``); all others sit in the struct ``rest``."""
    taken = set(named.values())
    rest = [F.col(f"`{c}`") for c in df.columns if c not in taken]
    return df.select(*[F.col(f"`{c}`").alias(k) for k, c in named.items()],
                     (F.struct(*rest) if rest else F.struct(F.lit(True).alias("none"))).alias("rest"))


def unpacked(df: DataFrame, columns: list[str], named: dict[str, str], new: dict[str, Column]) -> DataFrame:
    """Undo ``packed``: ``columns`` in their order, then ``new``, which replaces columns of the same name."""
    back = {c: k for k, c in named.items()}
    clash = {c.lower() for c in new}
    old = [(F.col(back[c]) if c in back else F.col("rest").getField(c)).alias(c)
           for c in columns if c.lower() not in clash]
    return df.select(*old, *[v.alias(k) for k, v in new.items()])


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python import this package, also where it is not installed there."""
    sc = spark.sparkContext
    name = f"{_PACKAGE.name}-{sc.applicationId}.zip"
    if any(name in str(p) for p in sys.path) or not _PACKAGE.is_dir():
        return
    folder = tempfile.mkdtemp(prefix=f"{_PACKAGE.name}-")
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w") as z:
        for f in sorted(_PACKAGE.rglob("*.py")):
            z.write(f, f.relative_to(_PACKAGE.parent))
    sc.addPyFile(path)
