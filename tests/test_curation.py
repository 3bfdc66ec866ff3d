"""The stored current bar table reads back as the curated table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candlestack import jobs
from candlestack.operators import indicators
from candlestack.plans.curation import read_current_bars, write_current_bars
from tests.conftest import data_dir
from tests.frames import diff_rows, rows_of_spark


def test_stored_table_round_trips(spark):
    tables_dir = data_dir("odd")
    target = os.path.join(tempfile.mkdtemp(prefix="curation-test-"), "current_bars")
    write_current_bars(spark, tables_dir, target)
    stored = read_current_bars(spark, target)
    want = rows_of_spark(jobs.curate_current_bars(spark, tables_dir))
    assert not diff_rows(rows_of_spark(stored.drop("year")), want, ["company_name", "date"])
    # Reports run on the stored table directly, and year filters prune.
    panel = indicators.indicator_panel(stored)
    assert panel.count() == len(want[1])
    plan = stored.where((F.col("year") >= 2020) & (F.col("date") >= F.lit("2020-01-01").cast("date")))
    assert "PartitionFilters: [isnotnull(year" in plan._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["curate_current_bars", "missing_counts", "candlesticks", "lag_features"])
def test_rows_are_sorted_after_the_shuffle(spark, small_dir, job):
    """An input split may be large, so no task may sort one whole."""
    plan = getattr(jobs, job)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange ") :]
    assert "Scan parquet" in before_shuffle
    assert "Sort " not in before_shuffle and "WindowGroupLimit" not in before_shuffle
