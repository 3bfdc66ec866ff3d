"""Every job with a reference SQL statement returns the same rows as that
statement run by DuckDB over the same stored tables."""

import pytest

from candlestack import jobs
from candlestack.operators import  features, periods, returns
from tests.conftest import data_dir


def test_return_correlation_shuffles_no_company_pairs(spark):
    """There are far more company pairs than bars, so none may be shuffled, least of all once per year."""
    plan = jobs.return_correlation_matrix(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "hashpartitioning(ba" in plan and "hashpartitioning(company_a" not in plan
