"""Later corrections of landed closes, and what they would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.operators.returns import clean_bars, daily_returns
from betapanel.operators.risk import rolling_beta
from betapanel.sources.schemas import BAR_COLUMNS
from betapanel.sources.tables import stash


def restated_bars(bars: DataFrame, parsed: DataFrame) -> DataFrame:
    """The bars with the close that landed last for their symbol and date.

    Only closes above 0 correct a bar; of those that landed together, the
    largest batch and then the largest close counts. All else stays.
    """
    last = (parsed.filter("date is not null and close > 0").groupBy("symbol", "date")
            .agg(F.max(F.struct("landed_at", "batch_id", "close"))["close"].alias("last_close")))
    return (bars.join(last, ["symbol", "date"], "left").withColumn("close", F.coalesce("last_close", "close"))
            .select(*BAR_COLUMNS))


def latest_betas(bars: DataFrame, name: str) -> DataFrame:
    """Each symbol's latest rolling beta, in column ``name``."""
    betas = rolling_beta(stash(daily_returns(clean_bars(bars))))
    return betas.groupBy("symbol").agg(F.max_by("rolling_beta", "date").alias(name))


def restatement_report(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Per symbol: bars, those whose close differs, the largest change in percent, and the latest beta of both."""
    was, now = F.col("close"), F.col("restated_close")
    change = F.abs((now - was) / F.nullif(was, F.lit(0.0))) * 100
    both = published.select("symbol", "date", "close").join(
        restated.select("symbol", "date", F.col("close").alias("restated_close")), ["symbol", "date"])
    return (both.groupBy("symbol").agg(F.count("*").alias("n_bars"), F.count_if(~was.eqNullSafe(now)).alias("corrected_bars"),
                                       F.max(change).alias("largest_change_pct"))
            .join(latest_betas(published, "published_beta"), "symbol", "left")
            .join(latest_betas(restated, "restated_beta"), "symbol", "left"))
