"""Each query with an expected-result SQL file matches DuckDB over the same tables."""

import pytest

from casework.testing import compare

# Exact counts that an approximate query is checked against, within its bound.
EXACT_FOR = {"exact_distinct_customers_daily": "approx_distinct_customers_daily"}
NAMES = sorted(n for n in compare.sql_files() if n not in EXACT_FOR)
APPROXIMATE = set()


@pytest.mark.parametrize("name", [n for n in NAMES if n not in APPROXIMATE])
def test_small(spark, small, name):
    assert compare.check(spark, small, name, tol=1e-6) == []


@pytest.mark.parametrize("name", [n for n in NAMES if n not in APPROXIMATE])
def test_odd_rows(spark, odd, name):
    assert compare.check(spark, odd, name, tol=1e-6) == []
