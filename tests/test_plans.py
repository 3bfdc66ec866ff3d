"""Physical plans: scans read only what a job needs, indicator stacks share
one shuffle by company, and nothing row-wise runs in Python."""

from candlestack import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_unused_columns(spark):
    plan = _plan(jobs.best_daily_return(spark, data_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "adj_close" not in read and "volume" not in read and "high" not in read


def test_indicator_panel_shuffles_twice(spark):
    plan = _plan(jobs.indicator_panel(spark, data_dir("sf0.001")))
    # One shuffle by (company, day) to pick current versions, one by company
    # for every window indicator together.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_current_versions_are_reduced_before_the_shuffle(spark):
    """Rows are dealt by company and day first and reduced there, before any
    later shuffle, so that no input split is sorted whole."""
    plan = _plan(jobs.curate_current_bars(spark, data_dir("sf0.001")))
    above, below = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in above and "Sort" in above and "Sort" not in below


def test_period_join_is_an_equi_join(spark):
    plan = _plan(jobs.period_average(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_least_squares_shuffles_factors_not_rows(spark):
    from candlestack.operators.curate import current_bars
    from candlestack.operators.features import feature_table
    from candlestack.operators.forecast import fit_regression
    from candlestack.sources import tables

    feats = feature_table(current_bars(tables.bar_rows(spark, data_dir("sf0.001"))))
    plan = _plan(fit_regression(feats))
    # Below the factoring step sit only the two shuffles of the feature
    # table (curation and the company window); above it, one shuffle of
    # factors to their company.
    below = plan[plan.index("MapInPandas"):]
    above = plan[: plan.index("MapInPandas")]
    assert below.count("Exchange hashpartitioning") == 2
    assert above.count("Exchange hashpartitioning") == 1


def test_file_audit_sorts_no_rows_before_the_shuffle(spark):
    plan = _plan(jobs.file_load_audit(spark, data_dir("sf0.001")))
    below = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "HashAggregate" in below and "Sort" not in below
