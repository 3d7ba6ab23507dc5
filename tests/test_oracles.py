"""Every job that has reference SQL returns exactly the rows that SQL gives (DuckDB over the inputs)."""

from __future__ import annotations

from pathlib import Path

import pytest

from conftest import assert_same_rows, duck_rows, spark_rows
from jobs import job

SQL_DIR = Path(__file__).resolve().parent.parent / "lakeops" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_small(spark, small_dir, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same_rows(spark_rows(job(name)(spark, small_dir)), duck_rows(sql, small_dir))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_odd_rows(spark, odd_dir, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same_rows(spark_rows(job(name)(spark, odd_dir)), duck_rows(sql, odd_dir))
