"""Alerts on days when an instrument moved far more than it usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.functions import BENCHMARK
from betapanel.operators.returns import by_symbol, in_series


def adjusted_returns(adjusted: DataFrame) -> DataFrame:
    """Return on the last positive split-adjusted close; a symbol's first row has none (NULL)."""
    close = F.col("adjusted_close")
    return adjusted.filter(close > 0).select("symbol", "date", (close / F.lag(close).over(by_symbol()) - 1).alias("daily_return"))


def volatility_alerts(returns: DataFrame, times: float = 3.0, before: int = 90, benchmark: str = BENCHMARK) -> DataFrame:
    """Returns larger than ``times`` the standard deviation of the ``before`` returns that precede them.

    The day itself doesn't count towards ``usual_move``, and a return with too
    few before it raises no alert. ``market_return`` is the benchmark's return on
    the date, or NULL. ``returns`` is read twice, so store it first.
    """
    earlier = by_symbol().rowsBetween(-before, -1)
    alerts = (in_series(returns).withColumns({"usual_move": F.stddev_samp("daily_return").over(earlier),
                                   "known": F.count("daily_return").over(earlier)})
              .filter((F.col("known") == before) & (F.abs("daily_return") > times * F.col("usual_move"))))
    market = returns.filter(F.col("symbol") == benchmark).select("date", F.col("daily_return").alias("market_return"))
    return alerts.join(market, "date", "left").select("symbol", "date", "daily_return", "usual_move", "market_return")
