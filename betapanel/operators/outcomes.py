"""What instruments returned after they were labelled, alone and against the benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.functions import BENCHMARK
from betapanel.operators.returns import DEFAULT_HORIZON, by_symbol


def next_returns(adjusted: DataFrame, horizon: int = DEFAULT_HORIZON, benchmark: str = BENCHMARK) -> DataFrame:
    """Percentage change of each split-adjusted close over the next ``horizon`` bars.

    ``market_return_pct`` is the benchmark's change between the same two dates.
    Either is NULL without a later bar, or if one of its two prices is missing
    or not above 0. ``adjusted`` is read three times, so store it first.
    """
    prices = adjusted.select("symbol", "date", F.when(F.col("adjusted_close") > 0, F.col("adjusted_close")).alias("price"))
    ahead = prices.withColumns({"next_date": F.lead("date", horizon).over(by_symbol()),
                                "next_price": F.lead("price", horizon).over(by_symbol())})
    market = prices.filter(F.col("symbol") == benchmark)
    start = market.select("date", F.col("price").alias("market_price"))
    end = market.select(F.col("date").alias("next_date"), F.col("price").alias("next_market_price"))
    return ahead.join(start, "date", "left").join(end, "next_date", "left").select(
        "symbol", "date", ((F.col("next_price") / F.col("price") - 1) * 100).alias("next_return_pct"),
        ((F.col("next_market_price") / F.col("market_price") - 1) * 100).alias("market_return_pct"))


def investment_type_outcomes(risk: DataFrame, following: DataFrame) -> DataFrame:
    """Per investment type: its labels, and the mean and sign of the returns that followed them.

    A label is one symbol on one date, however many seed rows the symbol has.
    Means and shares leave out unknown returns and are NULL when all are unknown.
    """
    labels = risk.select("symbol", "date", "investment_type").dropDuplicates(["symbol", "date"])
    own, market = F.col("next_return_pct"), F.col("market_return_pct")
    return labels.join(following, ["symbol", "date"], "left").groupBy("investment_type").agg(
        F.count("*").alias("n_labels"), F.count(own).alias("n_known"), F.avg(own).alias("mean_return_pct"),
        F.avg((own > 0).cast("double")).alias("gain_share"), F.avg(own - market).alias("mean_excess_pct"))
