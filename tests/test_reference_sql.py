"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from aquaspark.plans.oracle import reference_sql
from tests.jobs_by_name import job
from tests.oracle import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, base, name):
    assert_same_rows(job(name)(spark, base), SQL[name], base)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(job(name)(spark, odd), SQL[name], odd)
