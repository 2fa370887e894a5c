"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from compare import diff_summary, duckdb_result, duckdb_type, multiset
from starwright.jobs import JOBS, reference_sql

WITH_SQL = sorted(n for n in JOBS if reference_sql(n) is not None)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    df = JOBS[name](spark, source_dir)
    got_rows = [tuple(r) for r in df.collect()]
    cols, types, want_rows = duckdb_result(source_dir, reference_sql(name))
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    spark_types = [duckdb_type(f.dataType.simpleString()) for f in df.schema.fields]
    assert spark_types == types, f"types {spark_types} != {types}"
    got, want = multiset(got_rows), multiset(want_rows)
    assert got == want, diff_summary(got, want)
