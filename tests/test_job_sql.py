"""Every job that has plain SQL stating its result returns exactly what the SQL returns.

Each job runs on Spark over the raw feeds; the SQL runs on DuckDB over the same files. Rows are
compared as multisets, column names in order. Both the small scale and the odd tables (NULLs,
repeated rows and repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from creditmart.plans import catalog
from tests.comparing import duckdb_rows, spark_rows

JOB_SQL = catalog.job_sql()


@pytest.mark.parametrize("name", sorted(JOB_SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_its_sql(spark, small_dir, odd_dir, name, which):
    source_dir = small_dir if which == "small" else odd_dir
    job = getattr(catalog, name)
    result = job(spark, source_dir)
    names, expected = duckdb_rows(JOB_SQL[name], source_dir)
    assert result.columns == names
    actual = spark_rows(result)
    assert len(actual) == len(expected)
    assert actual == expected
