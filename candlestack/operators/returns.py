"""Daily returns and cross-company rankings per date.

Per-date groups hold at most one bar per company (the input is the
current bar table), so a date's group is bounded by the size of the
company universe, never by the raw row volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions.columns import advancement, daily_return
from candlestack.operators.curate import CURRENT_BARS_CTE
from candlestack.operators.ranking import with_bucket_offsets


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Adds ``daily_return``: (close - open) / open * 100, NULL on a zero open."""
    return bars.withColumn("daily_return", daily_return())


def daily_returns(bars: DataFrame) -> DataFrame:
    return bars.select("company_name", "date", daily_return().alias("daily_return"))


def _best_first(ret: str = "daily_return", name: str = "company_name"):
    """Ordering under which the best row is the least: non-NULL returns
    first, higher returns first, then the least name in binary order."""
    return F.struct(F.col(ret).isNull(), -F.col(ret), F.col(name))


def best_daily_return(bars: DataFrame) -> DataFrame:
    """For each date, the company with the greatest daily return.

    A grouped ``min_by`` rather than a sort-and-deduplicate: the partial
    aggregate keeps one candidate per date and map task, so the shuffle
    carries one row per date and partition.
    """
    r = daily_returns(bars)
    best = F.min_by(F.struct("company_name", "daily_return"), _best_first()).alias("b")
    return r.groupBy("date").agg(best).select(
        "date", F.col("b.company_name").alias("company_name"), F.col("b.daily_return").alias("daily_return")
    )


def daily_return_ranks(bars: DataFrame) -> DataFrame:
    """Rank of each bar's return among the same date's returns (1 = best).

    Ties share a rank; NULL returns get no rank.  ``n_ranked`` counts the
    date's non-NULL returns.
    """
    r = with_bucket_offsets(daily_returns(bars), "date", "daily_return", width=0.01)
    inside = Window.partitionBy("date", "_bucket").orderBy(F.col("daily_return").desc())
    rank = F.when(F.col("daily_return").isNotNull(), F.col("_above") + F.rank().over(inside))
    return r.select("company_name", "date", "daily_return", rank.cast("int").alias("return_rank"), F.col("_total").alias("n_ranked"))


def top_movers_daily(bars: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` greatest and ``k`` least non-NULL daily returns.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which trims each
    date to ``k`` rows before the full sort.
    """
    r = daily_returns(bars).where(F.col("daily_return").isNotNull())
    top = Window.partitionBy("date").orderBy(F.col("daily_return").desc(), F.col("company_name"))
    bottom = Window.partitionBy("date").orderBy(F.col("daily_return").asc(), F.col("company_name"))

    def side(w, label):
        return (
            r.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("date", F.lit(label).alias("side"), F.col("position").cast("int"), "company_name", "daily_return")
        )

    return side(top, "top").unionByName(side(bottom, "bottom"))


def _advancement_sums(bars: DataFrame) -> DataFrame:
    adv = advancement()
    return bars.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count(adv).alias("n_usable"),
        F.coalesce(F.sum(F.when(adv > 0, adv)), F.lit(0.0)).alias("total_upside"),
        F.coalesce(F.sum(F.when(adv < 0, -adv)), F.lit(0.0)).alias("total_downside"),
    )


def _ratio(up: str = "total_upside", down: str = "total_downside"):
    d = F.col(down)
    return F.try_divide(F.col(up), F.when(d != 0, d)).alias("upside_downside_ratio")


def upside_downside_ratio(bars: DataFrame) -> DataFrame:
    """Per date: summed positive advancement over summed negative advancement.

    Advancement is (close - open) * volume.  One aggregation by date with
    conditional sums replaces joining one column per company, so the plan
    does not grow with the number of companies.
    """
    s = _advancement_sums(bars)
    return s.select("date", "n_companies", "total_upside", "total_downside", _ratio())


def _universe_size(bars: DataFrame):
    """Number of companies with any current bar, as a scalar subquery."""
    return bars.select(F.count_distinct("company_name")).scalar()


def upside_downside_ratio_complete(bars: DataFrame) -> DataFrame:
    """The ratio only on dates where every company has a bar with a usable
    advancement.  The company count is a scalar subquery, not a join."""
    s = _advancement_sums(bars)
    return s.where(F.col("n_usable") == _universe_size(bars)).select(
        "date", "total_upside", "total_downside", _ratio()
    )


def upside_downside_ratio_as_written(bars: DataFrame) -> DataFrame:
    """The ratio with the legacy sign handling.

    Only dates on which every company has a bar count.  The first company
    (least name) is tested with ``> 0`` for the downside, so its gains
    land in the downside and its losses are lost; other companies'
    negative advancements keep their sign.  Any NULL advancement makes
    both totals NULL.
    """
    adv = advancement()
    first = bars.select(F.min("company_name")).scalar()
    is_first = F.col("company_name") == first
    down_part = F.when(is_first, F.when(adv > 0, adv).otherwise(0.0)).otherwise(
        F.when(adv < 0, adv).otherwise(0.0)
    )
    s = bars.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(adv).alias("n_usable"),
        F.sum(F.when(adv > 0, adv).otherwise(0.0)).alias("up"),
        F.sum(down_part).alias("down"),
    )
    complete = F.col("n_usable") == F.col("n")
    s = s.where(F.col("n") == _universe_size(bars)).select(
        "date",
        F.when(complete, F.col("up")).alias("total_upside"),
        F.when(complete, F.col("down")).alias("total_downside"),
    )
    return s.select("date", "total_upside", "total_downside", _ratio())



def excess_daily_return(bars: DataFrame) -> DataFrame:
    """Per bar: the daily return, the mean of all companies' non-NULL
    returns that date, and the difference (the company's return relative
    to the market).

    The market mean is one aggregate per date joined back on the date; a
    date's group is bounded by the number of companies.
    """
    r = daily_returns(bars)
    market = r.groupBy("date").agg(F.avg("daily_return").alias("market_return"))
    return r.join(market, "date").select(
        "company_name", "date", "daily_return", "market_return",
        (F.col("daily_return") - F.col("market_return")).alias("excess_return"),
    )

# Reference SQL (DuckDB dialect) for the results above; tests compare.
RETURNS_CTE = f"""{CURRENT_BARS_CTE},
returns AS (
  SELECT company_name, date,
         CASE WHEN open IS NULL OR open = 0 THEN NULL ELSE (close - open) / open * 100 END AS daily_return
  FROM current_bars
)"""

DAILY_RETURN_SQL = f"""WITH {RETURNS_CTE}
SELECT company_name, date, daily_return FROM returns"""

BEST_DAILY_RETURN_SQL = f"""WITH {RETURNS_CTE}
SELECT date, company_name, daily_return FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY daily_return DESC NULLS LAST, company_name) AS rn
  FROM returns
) t WHERE rn = 1"""

DAILY_RETURN_RANKS_SQL = f"""WITH {RETURNS_CTE}
SELECT company_name, date, daily_return,
       CASE WHEN daily_return IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY date ORDER BY daily_return DESC NULLS LAST) AS INTEGER) END
         AS return_rank,
       count(daily_return) OVER (PARTITION BY date) AS n_ranked
FROM returns"""

TOP_MOVERS_DAILY_SQL = f"""WITH {RETURNS_CTE},
ranked AS (
  SELECT date, company_name, daily_return,
         row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, company_name) AS top_pos,
         row_number() OVER (PARTITION BY date ORDER BY daily_return ASC, company_name) AS bottom_pos
  FROM returns WHERE daily_return IS NOT NULL
)
SELECT date, 'top' AS side, CAST(top_pos AS INTEGER) AS position, company_name, daily_return
FROM ranked WHERE top_pos <= 5
UNION ALL
SELECT date, 'bottom' AS side, CAST(bottom_pos AS INTEGER) AS position, company_name, daily_return
FROM ranked WHERE bottom_pos <= 5"""

_ADVANCE_CTE = f"""{CURRENT_BARS_CTE},
advance AS (SELECT date, company_name, (close - open) * volume AS adv FROM current_bars)"""

UPSIDE_DOWNSIDE_RATIO_SQL = f"""WITH {_ADVANCE_CTE},
sums AS (
  SELECT date, count(*) AS n_companies,
         coalesce(sum(CASE WHEN adv > 0 THEN adv END), 0) AS total_upside,
         coalesce(sum(CASE WHEN adv < 0 THEN -adv END), 0) AS total_downside
  FROM advance GROUP BY date
)
SELECT date, n_companies, total_upside, total_downside,
       total_upside / NULLIF(total_downside, 0) AS upside_downside_ratio
FROM sums"""

UPSIDE_DOWNSIDE_RATIO_COMPLETE_SQL = f"""WITH {_ADVANCE_CTE},
sums AS (
  SELECT date, count(adv) AS n_usable,
         coalesce(sum(CASE WHEN adv > 0 THEN adv END), 0) AS total_upside,
         coalesce(sum(CASE WHEN adv < 0 THEN -adv END), 0) AS total_downside
  FROM advance GROUP BY date
)
SELECT date, total_upside, total_downside, total_upside / NULLIF(total_downside, 0) AS upside_downside_ratio
FROM sums
WHERE n_usable = (SELECT count(DISTINCT company_name) FROM current_bars)"""

UPSIDE_DOWNSIDE_RATIO_AS_WRITTEN_SQL = f"""WITH {_ADVANCE_CTE},
universe AS (SELECT count(DISTINCT company_name) AS n, min(company_name) AS first_company FROM current_bars),
sums AS (
  SELECT date, count(*) AS n, count(adv) AS n_usable,
         sum(CASE WHEN adv > 0 THEN adv ELSE 0 END) AS up,
         sum(CASE WHEN company_name = (SELECT first_company FROM universe)
                  THEN CASE WHEN adv > 0 THEN adv ELSE 0 END
                  ELSE CASE WHEN adv < 0 THEN adv ELSE 0 END END) AS down
  FROM advance GROUP BY date
),
totals AS (
  SELECT date,
         CASE WHEN n_usable = n THEN up END AS total_upside,
         CASE WHEN n_usable = n THEN down END AS total_downside
  FROM sums WHERE n = (SELECT n FROM universe)
)
SELECT date, total_upside, total_downside, total_upside / NULLIF(total_downside, 0) AS upside_downside_ratio
FROM totals"""


EXCESS_DAILY_RETURN_SQL = f"""WITH {RETURNS_CTE}
SELECT company_name, date, daily_return, avg(daily_return) OVER (PARTITION BY date) AS market_return,
       daily_return - avg(daily_return) OVER (PARTITION BY date) AS excess_return
FROM returns"""
