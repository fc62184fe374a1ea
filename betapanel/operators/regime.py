"""Per-date roll-ups of the volatility and risk/reward marts.

Each is one ``groupBy("date")`` with conditional aggregates, so Spark
combines rows map-side and shuffles at most one partial row per date and
map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betapanel.functions import divide_or_zero

# Sector baskets of the regime mart: risk-on funds, risk-off funds, and the
# fund whose weight concentration is tracked.
OFFENSIVE = ("XLK", "XLY", "XLF")
DEFENSIVE = ("XLU", "XLP", "XLV")
FOCUS = "XLK"
# The eleven core sector funds, in the order of the beta matrix columns.
CORE_FUNDS = ("XLK", "XLF", "XLY", "XLI", "XLE", "XLB", "XLV", "XLU", "XLC", "XLP", "XLRE")


def _basket_mean(basket) -> F.Column:
    return F.avg(F.when(F.col("symbol").isin(list(basket)), F.col("rolling_beta")))


def _basket_members(basket) -> F.Column:
    return F.count(F.when(F.col("symbol").isin(list(basket)), F.col("rolling_beta")))


def basket_average(volatility: DataFrame, offensive=OFFENSIVE, defensive=DEFENSIVE) -> DataFrame:
    """Per date and basket, the mean beta of its members' rows and how many there were."""
    per_date = volatility.groupBy("date").agg(
        _basket_mean(offensive).alias("o_mean"), _basket_members(offensive).alias("o_n"),
        _basket_mean(defensive).alias("d_mean"), _basket_members(defensive).alias("d_n"))
    return per_date.select("date", F.inline(F.array(
        F.struct(F.lit("offensive").alias("basket"), F.col("o_mean").alias("mean_beta"),
                 F.col("o_n").alias("members")),
        F.struct(F.lit("defensive").alias("basket"), F.col("d_mean").alias("mean_beta"),
                 F.col("d_n").alias("members")))))


def cross_section_mean(volatility: DataFrame) -> DataFrame:
    """Per date, the unweighted mean beta over every row of the mart."""
    return volatility.groupBy("date").agg(F.avg("rolling_beta").alias("avg_market_beta"),
                                          F.count("rolling_beta").alias("n_rows"))


def _regime_columns(volatility: DataFrame, offensive, defensive, focus) -> DataFrame:
    return volatility.groupBy("date").agg(
        _basket_mean(offensive).alias("offensive_beta"),
        _basket_mean(defensive).alias("defensive_beta"),
        F.max(F.when(F.col("symbol") == focus, F.col("rolling_beta"))).alias("tech_beta"),
        F.avg("rolling_beta").alias("avg_market_beta"),
    ).withColumn("sentiment_spread", F.col("offensive_beta") - F.col("defensive_beta")) \
     .withColumn("tech_bubble_ratio", divide_or_zero("tech_beta", "avg_market_beta"))


def sentiment_spread(volatility: DataFrame, offensive=OFFENSIVE, defensive=DEFENSIVE) -> DataFrame:
    """Per date, offensive minus defensive mean beta (NULL if either basket is absent)."""
    return _regime_columns(volatility, offensive, defensive, FOCUS).select(
        "date", "offensive_beta", "defensive_beta", "sentiment_spread")


def bubble_ratio(volatility: DataFrame, focus: str = FOCUS) -> DataFrame:
    """Per date, the focus fund's beta over the mean beta of all rows (0 if the mean is 0)."""
    return _regime_columns(volatility, OFFENSIVE, DEFENSIVE, focus).select(
        "date", "tech_beta", "avg_market_beta", "tech_bubble_ratio")


def market_regime(volatility: DataFrame, offensive=OFFENSIVE, defensive=DEFENSIVE,
                  focus: str = FOCUS) -> DataFrame:
    """Regime mart: basket betas, their spread and the focus concentration ratio.

    Dates without a focus beta, or whose mean beta is NULL or 0 (each
    series' first, all-zero date), are left out.
    """
    cols = _regime_columns(volatility, offensive, defensive, focus)
    return (cols.filter(F.col("tech_beta").isNotNull() & F.col("avg_market_beta").isNotNull()
                        & (F.col("avg_market_beta") != 0))
            .select("date", "offensive_beta", "defensive_beta", "sentiment_spread", "tech_bubble_ratio"))


def sector_beta_matrix(volatility: DataFrame, funds=CORE_FUNDS) -> DataFrame:
    """One row per date, one ``beta_<fund>`` column per fund (largest beta if repeated)."""
    aggs = [F.max(F.when(F.col("symbol") == f, F.col("rolling_beta"))).alias(f"beta_{f.lower()}")
            for f in funds]
    return (volatility.filter(F.col("symbol").isin(list(funds)))
            .groupBy("date").agg(*aggs))


def sector_risk_contribution(volatility_w: DataFrame) -> DataFrame:
    """Per date and sector name, summed impact, the weight behind it, members and mean beta.

    ``volatility_w`` is the mart with ``approx_weight_pct`` kept.
    """
    return (volatility_w.filter(F.col("sector_name").isNotNull())
            .groupBy("date", "sector_name").agg(
                F.sum("weighted_impact").alias("total_impact"),
                F.sum(F.when(F.col("weighted_impact").isNotNull(), F.col("approx_weight_pct")))
                .alias("total_weight_pct"),
                F.count(F.lit(1)).alias("members"),
                F.avg("rolling_beta").alias("mean_beta")))


def index_risk_by_date(volatility_w: DataFrame) -> DataFrame:
    """Per date, the index beta implied by summed impacts and the weight it covers."""
    return volatility_w.groupBy("date").agg(
        F.sum("weighted_impact").alias("index_beta"),
        F.sum(F.when(F.col("weighted_impact").isNotNull(), F.col("approx_weight_pct")))
        .alias("weight_pct_covered"),
        F.countDistinct("symbol").alias("n_symbols"))


def latest_risk_snapshot(risk: DataFrame) -> DataFrame:
    """Each instrument's rows on its latest date in the risk/reward mart."""
    latest = F.max("date").over(Window.partitionBy("symbol"))
    return risk.withColumn("_latest", latest).filter(F.col("date") == F.col("_latest")).drop("_latest")


def investment_type_mix(risk: DataFrame) -> DataFrame:
    """Per date and label, the number of rows and their mean horizon return."""
    return risk.groupBy("date", "investment_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("total_return_pct").alias("mean_return_pct"))


def regime_episodes(regime: DataFrame, concentrated: float = 1.2) -> DataFrame:
    """Unbroken episodes of the market being offensive, defensive or neutral, from the regime mart.

    The sign of the sentiment spread tells a date's regime; dates without a
    spread break no episode. ``concentrated_dates`` counts an episode's dates on
    which the focus fund's ratio exceeds ``concentrated``. The mart has one row
    a date, so the one window over all of them is bounded by the calendar.
    """
    spread = F.col("sentiment_spread")
    dates = regime.filter(spread.isNotNull()).withColumn(
        "regime", F.when(spread > 0, "offensive").when(spread < 0, "defensive").otherwise("neutral"))
    by_date = Window.orderBy("date")
    starts = F.coalesce((F.lag("regime").over(by_date) != F.col("regime")).cast("int"), F.lit(1))
    return (dates.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(by_date))
            .groupBy("episode", "regime")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("n_dates"),
                 F.avg(spread).alias("mean_spread"),
                 F.count_if(F.col("tech_bubble_ratio") > concentrated).alias("concentrated_dates"))
            .drop("episode"))
