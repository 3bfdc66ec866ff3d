"""Approximate statistics stay within their stated error of exact values."""

import bisect

from candlestack import jobs
from candlestack.operators.curate import CURRENT_BARS_CTE
from tests.conftest import data_dir
from tests.frames import duck

RETURNS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT company_name, (close - open) / open * 100 AS r FROM current_bars
WHERE open IS NOT NULL AND open <> 0 AND close IS NOT NULL"""


def _within_rank_error(sorted_values, v, q, slack=0.01):
    n = len(sorted_values)
    below = bisect.bisect_left(sorted_values, v)
    at_or_below = bisect.bisect_right(sorted_values, v)
    return at_or_below > below and below <= (q + slack) * n and at_or_below >= (q - slack) * n


def test_return_quantiles(spark):
    tables_dir = data_dir("sf0.01")
    exact = {}
    for name, r in duck(tables_dir).sql(RETURNS_SQL).fetchall():
        exact.setdefault(name, []).append(r)
    got = jobs.approx_return_quantiles(spark, tables_dir).collect()
    assert {g.company_name for g in got} == set(exact)
    for g in got:
        values = sorted(exact[g.company_name])
        assert g.n == len(values)
        for q, v in zip([0.05, 0.25, 0.5, 0.75, 0.95], [g.p05, g.p25, g.p50, g.p75, g.p95]):
            assert _within_rank_error(values, v, q), (g.company_name, q, v)


def test_summary_percentiles(spark):
    tables_dir = data_dir("odd")
    con = duck(tables_dir)
    got = jobs.approx_summary_percentiles(spark, tables_dir).collect()
    assert got
    for g in got:
        values = sorted(
            v for (v,) in con.sql(
                f"WITH {CURRENT_BARS_CTE} SELECT {g.column_name} FROM current_bars "
                f"WHERE company_name = ? AND {g.column_name} IS NOT NULL", params=[g.company_name]
            ).fetchall()
        )
        assert g.n == len(values) > 0
        for q, v in zip([0.25, 0.5, 0.75], [g.q25, g.q50, g.q75]):
            assert _within_rank_error(values, v, q), (g.company_name, g.column_name, q, v)


def test_active_companies(spark):
    tables_dir = data_dir("sf0.1")
    exact = dict(duck(tables_dir).sql(
        f"WITH {CURRENT_BARS_CTE} SELECT year(date), count(DISTINCT company_name) FROM current_bars GROUP BY 1"
    ).fetchall())
    got = {r.year: r.n_companies for r in jobs.approx_active_companies(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.02 * n, (year, got[year], n)
