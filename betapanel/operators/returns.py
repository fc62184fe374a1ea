"""Clean bars and per-symbol returns.

All windows are ``partitionBy("symbol").orderBy("date")``: one shuffle by
symbol, after which the lag, the benchmark join (broadcast) and the rolling
frame reuse the same partitioning and sort. A symbol holds one bar per
trading day, so no window partition grows with the number of landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betapanel.functions import divide_or_null, surrogate_key

DEFAULT_HORIZON = 90

#: How many rows :func:`in_series` gives a task, so that some sorted copies of them fit into its memory.
ROWS_PER_TASK = 200_000


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def in_series(df: DataFrame, rows: int | None = None, by: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Rows dealt out by symbol to as many tasks as their number asks for.

    Windows over symbols that follow need no other shuffle. Left to itself, Spark
    makes about as many tasks as there are cores, and the memory of each grows
    with the table. ``rows`` is about how many rows there are; without it they are
    counted, which costs little only for a stored table.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(rows // ROWS_PER_TASK + 1, *by)


def clean_bars(bars: DataFrame, rows: int | None = None) -> DataFrame:
    """Staged form of raw bars: upper-case symbols, doubles, dated rows, a text key.

    Whole rows that repeat are kept once; rows that share a key but differ
    in a value all stay (the uniqueness check on the key reports them).

    Rows are hash-partitioned by the normalised symbol once: the distinct
    and every per-symbol window downstream reuse that partitioning, so the
    clean bars and returns cost one shuffle. Raw bars hold one row per
    (symbol, date), so a symbol's partition is bounded by its trading days.
    ``rows`` is about how many bars there are (see :func:`in_series`); give it
    unless the bars are stored.
    """
    rows = bars.count() if rows is None else rows
    typed = (bars.filter(F.col("date").isNotNull())
            .select(F.upper("symbol").alias("symbol"),
                    F.col("date").cast("date").alias("date"),
                    *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close", "volume")]))
    return (in_series(typed, rows)
            .distinct()
            .withColumn("pk_symbol_date", surrogate_key("symbol", "date", "|")))


def previous_close(clean: DataFrame) -> DataFrame:
    """Each bar with the close of the symbol's next-earlier bar, whatever the gap."""
    return clean.select("symbol", "date", "close",
                        F.lag("close").over(by_symbol()).alias("prev_close"))


def lagged_close(clean: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Each bar with the close ``horizon`` rows earlier (rows, not days)."""
    return clean.select("symbol", "date", "close",
                        F.lag("close", horizon).over(by_symbol()).alias("lagged_close"))


def daily_returns(clean: DataFrame) -> DataFrame:
    """Simple return on unadjusted closes between consecutive bars.

    Rows without a previous close are dropped (each symbol's first bar and
    the bar after a NULL close); a zero previous close or a NULL close keeps
    the row with a NULL return.
    """
    return (previous_close(clean)
            .filter(F.col("prev_close").isNotNull())
            .select("symbol", "date", "close",
                    divide_or_null(F.col("close") - F.col("prev_close"), "prev_close").alias("daily_return")))


def horizon_return(clean: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Percentage return over the last ``horizon`` bars; rows without that lag dropped."""
    return (lagged_close(clean, horizon)
            .filter(F.col("lagged_close").isNotNull())
            .withColumn("total_return_pct",
                        divide_or_null(F.col("close") - F.col("lagged_close"), "lagged_close") * 100))


def split_adjusted_bars(bars: DataFrame, most: int = 10) -> DataFrame:
    """Closes without the jumps of share splits.

    A close that is 1/k of the last positive one before it, for a whole k from 2
    to ``most`` and to within k/32, marks a split of one share into k
    (``split_ratio`` k); k times as much marks k shares that became one (1/k).
    Every close is divided by the ratios of its symbol's later bars.
    """
    close = F.col("close")
    before = F.last(F.when(close > 0, close), ignorenulls=True).over(by_symbol().rowsBetween(Window.unboundedPreceding, -1))

    def whole(ratio: F.Column) -> F.Column:
        k = F.round(ratio)
        return F.when(k.between(2, most) & (F.abs(ratio - k) <= k / 32), k)

    ratio = F.when(close > 0, F.coalesce(whole(F.col("before") / F.nullif(close, F.lit(0.0))),
                                         1 / whole(close / F.col("before"))))
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    return (bars.select("symbol", "date", "close", before.alias("before"))
            .withColumn("split_ratio", F.coalesce(ratio, F.lit(1.0)))
            .select("symbol", "date", "close", "split_ratio",
                    (close / F.coalesce(F.product("split_ratio").over(later), F.lit(1.0))).alias("adjusted_close")))
