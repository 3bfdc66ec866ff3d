"""Properties of the operators on generated bar series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlestack.operators import indicators
from candlestack.operators.curate import current_bars
from candlestack.operators.features import feature_table

SCHEMA = ("date timestamp_ntz, high double, low double, open double, close double, volume double, "
          "adj_close double, company_name string, file_name string, line_no int, loaded_at timestamp_ntz")

price = st.one_of(st.none(), st.floats(min_value=0.5, max_value=500, allow_nan=False))
bar = st.tuples(price, price, price, price, st.one_of(st.none(), st.floats(min_value=0, max_value=1e6)))


def _rows(series, company="P", loaded=dt.datetime(2024, 6, 1)):
    rows = []
    day = dt.datetime(2024, 1, 1)
    for i, (h, lo, o, c, v) in enumerate(series):
        rows.append((day + dt.timedelta(days=i), h, lo, o, c, v, c, company, "f.csv", i + 2, loaded))
    return rows


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(bar, min_size=1, max_size=40))
def test_oscillators_stay_in_range(spark, series):
    bars = current_bars(spark.createDataFrame(_rows(series), SCHEMA))
    for r in indicators.indicator_panel(bars).collect():
        for v in (r.rsi, r.imi, r.mfi):
            assert v is None or 0 <= v <= 100


@SETTINGS
@given(st.lists(bar, min_size=2, max_size=30), st.integers(min_value=1, max_value=6))
def test_row_order_partitioning_and_other_companies_do_not_matter(spark, series, parts):
    alone = spark.createDataFrame(_rows(series), SCHEMA)
    other = spark.createDataFrame(_rows(list(reversed(series)), company="Q"), SCHEMA)
    # A stale older version of every row must lose to the current one.
    stale = spark.createDataFrame(_rows([(1.0, 1.0, 1.0, 1.0, 1.0)] * len(series),
                                        loaded=dt.datetime(2024, 1, 1)), SCHEMA)
    mixed = alone.unionByName(other).unionByName(stale).unionByName(alone).repartition(parts).orderBy(F.rand(3))
    want = sorted(indicators.indicator_panel(current_bars(alone)).collect())
    got = sorted(indicators.indicator_panel(current_bars(mixed)).where("company_name = 'P'").collect())
    assert got == want


@SETTINGS
@given(st.lists(bar, min_size=8, max_size=30), st.floats(min_value=1, max_value=400))
def test_a_later_bar_changes_no_earlier_feature(spark, series, new_close):
    base = spark.createDataFrame(_rows(series), SCHEMA)
    changed = list(series)
    h, lo, o, _, v = changed[-1]
    changed[-1] = (h, lo, o, new_close, v)
    edited = spark.createDataFrame(_rows(changed), SCHEMA)
    last_day = dt.date(2024, 1, 1) + dt.timedelta(days=len(series) - 1)
    cols = [c for c in feature_table(current_bars(base)).columns if c != "label"]

    def early(df):
        # The label of the bar before the edited one is the edited close.
        t = feature_table(current_bars(df)).where(F.col("date") < F.lit(last_day - dt.timedelta(days=1)))
        return sorted(t.select(*cols).collect())

    assert early(base) == early(edited)
