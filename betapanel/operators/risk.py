"""Rolling covariance and beta against the benchmark, and the volatility mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betapanel.functions import (
    BENCHMARK,
    beta_default,
    divide_or_null,
    divide_or_zero,
    investment_type,
    sector_label,
)
from betapanel.operators.returns import daily_returns, in_series
from betapanel.sources.tables import stash

DEFAULT_PRECEDING = 90

# One row per trading day is 252 rows a year; a century of history is about
# 37,000 calendar days. The benchmark side is broadcast only under this bound.
BENCHMARK_BROADCAST_MAX_ROWS = 100_000


def benchmark_split(returns: DataFrame, benchmark: str = BENCHMARK) -> tuple[DataFrame, DataFrame]:
    """The benchmark's returns (date, market_return) and every other symbol's (sector_return)."""
    market = (returns.filter(F.col("symbol") == benchmark)
              .select("date", F.col("daily_return").alias("market_return")))
    sectors = (returns.filter(F.col("symbol") != benchmark)
               .select("symbol", "date", F.col("daily_return").alias("sector_return")))
    return market, sectors


def benchmark_align(returns: DataFrame, benchmark: str = BENCHMARK,
                    broadcast_benchmark: bool = True, series: bool = False) -> DataFrame:
    """Each instrument's daily return paired with the benchmark's on the same date.

    The benchmark has one bar per trading day, so its side is bounded by the
    calendar (see ``BENCHMARK_BROADCAST_MAX_ROWS``) and is broadcast: the
    instrument side keeps its partitioning by symbol and the rolling window
    that follows needs no second shuffle. Jobs that counted the benchmark
    rows pass ``broadcast_benchmark=False`` above the bound, which falls back
    to a shuffle join.

    ``series`` deals the rows out for windows over symbols (see
    :func:`~betapanel.operators.returns.in_series`); ``returns`` must be stored.
    """
    market, sectors = benchmark_split(returns, benchmark)
    if broadcast_benchmark:
        market = F.broadcast(market)
        if series:
            sectors = in_series(sectors, returns.count())
    aligned = sectors.join(market, "date").select("symbol", "date", "sector_return", "market_return")
    return in_series(aligned, returns.count()) if series and not broadcast_benchmark else aligned


def rolling_moments(aligned: DataFrame, preceding: int = DEFAULT_PRECEDING) -> DataFrame:
    """Sliding count and sums over the current and ``preceding`` aligned rows.

    ``n`` counts rows with NULL returns; each sum skips its own NULL terms.

    A series is cut into blocks as long as a frame, so every frame is the start
    of one block and the end of the block before. Each row therefore adds to two
    running sums, not to every frame that holds it, and no rounding error is
    carried beyond a block.
    """
    size = preceding + 1
    nth, m, s = F.col("nth"), F.col("market_return"), F.col("sector_return")
    terms = {"sum_m": m, "sum_s": s, "sum_ms": m * s, "sum_mm": m * m}
    block = Window.partitionBy("symbol", "block")
    start = block.orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = block.orderBy(F.desc("nth")).rowsBetween(Window.unboundedPreceding, 0)
    series = Window.partitionBy("symbol").orderBy("block", "nth")

    def frame_sum(name: str) -> F.Column:
        own = F.sum(terms[name]).over(start)
        before = F.when(nth % size < preceding, F.lag(f"{name}_to_end", preceding).over(series))
        return F.coalesce(own + before, own, before).alias(name)

    return (aligned.withColumn("nth", F.row_number().over(Window.partitionBy("symbol").orderBy("date")) - 1)
            .withColumn("block", F.floor(nth / size))
            .withColumns({f"{name}_to_end": F.sum(term).over(end) for name, term in terms.items()})
            .select("symbol", "date", F.least(nth + 1, F.lit(size)).cast("bigint").alias("n"), *map(frame_sum, terms)))


def _with_beta(moments: DataFrame) -> DataFrame:
    n = F.col("n")
    c = F.col("sum_ms") - F.col("sum_m") * F.col("sum_s") / n
    v = F.col("sum_mm") - F.col("sum_m") * F.col("sum_m") / n
    return moments.select(
        "symbol", "date", "n",
        divide_or_null(c, n - 1).alias("rolling_covariance"),
        divide_or_null(v, n - 1).alias("rolling_market_variance"),
        divide_or_zero(c, v).alias("rolling_beta"),
    )


def rolling_covariance(returns: DataFrame, preceding: int = DEFAULT_PRECEDING,
                       benchmark: str = BENCHMARK, broadcast_benchmark: bool = True) -> DataFrame:
    """Sample covariance with the benchmark and the benchmark's variance, per aligned row."""
    betas = _with_beta(rolling_moments(benchmark_align(returns, benchmark, broadcast_benchmark, series=True), preceding))
    return betas.select("symbol", "date", "n", "rolling_covariance", "rolling_market_variance")


def rolling_beta(returns: DataFrame, preceding: int = DEFAULT_PRECEDING,
                 benchmark: str = BENCHMARK, broadcast_benchmark: bool = True) -> DataFrame:
    """``C / V`` over the rolling frame; exactly 0 when ``V`` is 0 (no warm-up)."""
    betas = _with_beta(rolling_moments(benchmark_align(returns, benchmark, broadcast_benchmark, series=True), preceding))
    return betas.select("symbol", "date", "rolling_beta")


def weighted_impact(betas: DataFrame, seed: DataFrame) -> DataFrame:
    """Beta times the instrument's index weight in percent, divided by 100.

    A left join on the exact ticker: k seed rows give k rows, none gives one
    row with NULL weight and impact. The seed is a small dimension, so Spark
    broadcasts it when its measured size is under the broadcast threshold
    and shuffles it otherwise.
    """
    joined = betas.join(seed.select("symbol", "sector_name", "approx_weight_pct"), "symbol", "left")
    return joined.withColumn(
        "weighted_impact", F.col("rolling_beta") * F.col("approx_weight_pct") / 100)


def sector_volatility(returns: DataFrame, seed: DataFrame, preceding: int = DEFAULT_PRECEDING,
                      benchmark: str = BENCHMARK, broadcast_benchmark: bool = True,
                      keep_weight: bool = False) -> DataFrame:
    """The volatility mart: rolling covariance, variance, beta and weighted impact.

    One row per instrument return aligned with a benchmark date, per seed
    row with exactly that ticker. ``keep_weight`` also returns
    ``approx_weight_pct`` for roll-ups that need the weight behind an impact.
    """
    betas = _with_beta(rolling_moments(benchmark_align(returns, benchmark, broadcast_benchmark, series=True), preceding))
    mart = weighted_impact(betas, seed)
    cols = ["symbol", "sector_name", "date", "rolling_covariance", "rolling_market_variance",
            "rolling_beta", "weighted_impact"]
    if keep_weight:
        cols.append("approx_weight_pct")
    return mart.select(*cols)


def changed_ranges(mart: DataFrame, added: DataFrame, removed: DataFrame, preceding: int = DEFAULT_PRECEDING,
                   benchmark: str = BENCHMARK) -> DataFrame:
    """Which rows of each instrument's volatility series a change of bars affects.

    ``added`` and ``removed`` hold the symbol and date of bars that are new, and
    of the oldest ones that fell out of the lookback, as against those that
    ``mart`` was built from. A bar of the benchmark changes every instrument.
    Returns symbol, ``head_to`` (rows up to it have lost a part of their frame;
    NULL for none), ``tail_from`` (rows from it on have a new bar in their
    frame; NULL for none) and ``history_from`` (bars from it on fill the frames
    of those rows; NULL if that takes all).
    """
    bars = added.withColumn("added", F.col("date")).unionByName(removed.withColumn("removed", F.col("date")), allowMissingColumns=True)
    edges = [F.min("added").alias("tail_from"), F.max("removed").alias("removed_to")]
    market = bars.filter(F.col("symbol") == benchmark).agg(*edges).first()
    edges = (mart.select("symbol").distinct().join(bars.groupBy("symbol").agg(*edges), "symbol", "full_outer")
             .filter(F.col("symbol") != benchmark)
             .select("symbol", F.least("tail_from", F.lit(market["tail_from"]).cast("date")).alias("tail_from"),
                     F.greatest("removed_to", F.lit(market["removed_to"]).cast("date")).alias("removed_to")))
    dated = in_series(mart.select("symbol", "date")).join(edges, "symbol")
    series = Window.partitionBy("symbol")
    # One row more at each side: the series' new first bar has no return, and a return needs the bar before it.
    head = (dated.filter("date > removed_to").withColumn("nth", F.dense_rank().over(series.orderBy("date")))
            .filter(F.col("nth") <= preceding + 2).groupBy("symbol").agg(F.max("date").alias("head_to")))
    history = (dated.filter("date < tail_from").withColumn("nth", F.dense_rank().over(series.orderBy(F.desc("date"))))
               .filter(F.col("nth") == preceding + 2).groupBy("symbol").agg(F.min("date").alias("history_from")))
    return (edges.join(head, "symbol", "left").join(history, "symbol", "left")
            .select("symbol", F.coalesce("head_to", "removed_to").alias("head_to"), "tail_from", "history_from"))


def updated_volatility(mart: DataFrame, bars: DataFrame, ranges: DataFrame, seed: DataFrame,
                       benchmark: str = BENCHMARK, broadcast_benchmark: bool = True) -> DataFrame:
    """The volatility mart after a change of bars; only rows in ``ranges`` (see :func:`changed_ranges`) are computed.

    ``bars`` are all clean bars after the change. Of each instrument, the bars
    that the changed rows' frames need are read; all other rows of ``mart`` stay.
    ``seed`` must be the one that the mart was built with.
    """
    head, tail = F.col("date") <= F.col("head_to"), F.col("date") >= F.col("tail_from")
    changed = F.coalesce(head, F.lit(False)) | F.coalesce(tail, F.lit(False))
    history = F.col("tail_from").isNotNull() & F.coalesce(F.col("date") >= F.col("history_from"), F.lit(True))
    needed = F.coalesce(head, F.lit(False)) | history
    own = bars.filter(F.col("symbol") != benchmark).join(ranges, "symbol").filter(needed).select(bars.columns)
    read = own.unionByName(bars.filter(F.col("symbol") == benchmark))
    new = sector_volatility(stash(daily_returns(in_series(read, mart.count()))), seed, benchmark=benchmark, broadcast_benchmark=broadcast_benchmark)
    return (mart.join(ranges, "symbol").filter(~changed).select(mart.columns)
            .unionByName(new.join(ranges, "symbol").filter(changed).select(mart.columns)))


def sector_enrich(symbols: DataFrame, seed: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Sector name, weight and display label for each distinct ticker."""
    return (symbols.select("symbol").distinct()
            .join(seed.select("symbol", "sector_name", "approx_weight_pct"), "symbol", "left")
            .select("symbol", "sector_name", "approx_weight_pct",
                    sector_label("symbol", "sector_name", benchmark).alias("label")))


def risk_attach(horizon: DataFrame, volatility: DataFrame, rows: int | None = None) -> DataFrame:
    """Each horizon-return row with the rolling beta of the same symbol and date.

    ``rows`` is about how many there are; without it, the volatility mart's are
    counted, so that should be stored then.
    """
    rows, key = volatility.count() if rows is None else rows, ("symbol", "date")
    return (in_series(horizon.select(*key, "total_return_pct"), rows, key)
            .join(in_series(volatility.select(*key, "rolling_beta"), rows, key), [*key], "left"))


def risk_reward(horizon: DataFrame, volatility: DataFrame, seed: DataFrame,
                beta_threshold: float = 1.0, benchmark: str = BENCHMARK, rows: int | None = None) -> DataFrame:
    """Risk/reward mart: every instrument-day labelled by horizon return and beta.

    Horizon rows (benchmark included) are left-joined to the volatility mart
    on symbol and date and to the seed on symbol; repeated matches repeat the
    row. The missing beta of the benchmark and of unaligned days is defaulted
    before classifying (1.0 for the benchmark, else 0). ``rows`` is as in
    :func:`risk_attach`.
    """
    joined = (risk_attach(horizon, volatility, rows)
              .join(seed.select("symbol", "sector_name", "approx_weight_pct"), "symbol", "left"))
    beta = beta_default("symbol", "rolling_beta", benchmark)
    return joined.select(
        "symbol", "date",
        sector_label("symbol", "sector_name", benchmark).alias("sector_name"),
        "approx_weight_pct",
        beta.alias("avg_risk_beta"),
        "total_return_pct",
        investment_type("symbol", "total_return_pct", beta, beta_threshold, benchmark).alias("investment_type"),
    )


def bar_gaps(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Benchmark trading days inside an instrument's own date range with no bar of it.

    Consecutive bars of each symbol bound the calendar days missing between
    them; those days are generated per gap (``sequence``) and kept when the
    benchmark traded. The benchmark's distinct dates are bounded by the
    calendar, so that side is broadcast. No per-symbol range is ever
    crossed with the whole calendar.
    """
    prev = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    gaps = (bars.filter(F.col("symbol") != benchmark)
            .select("symbol", "date", prev.alias("prev_date"))
            .filter(F.datediff("date", "prev_date") > 1))
    missing = gaps.select("symbol", F.explode(F.sequence(F.date_add("prev_date", 1),
                                                          F.date_sub("date", 1))).alias("date"))
    bench_dates = bars.filter(F.col("symbol") == benchmark).select("date").distinct()
    return missing.join(F.broadcast(bench_dates), "date", "left_semi").select("symbol", "date")


def bar_gap_report(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Per instrument, how complete its feed is against the benchmark's trading days.

    ``missing_days`` counts the benchmark days inside the instrument's own date
    range with no bar of it (see :func:`bar_gaps`); ``coverage`` is the share
    of those benchmark days that do have a bar. Instruments without gaps are
    listed with 0 missing days.
    """
    span = (bars.filter(F.col("symbol") != benchmark).groupBy("symbol")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct("date").alias("bar_days")))
    missing = bar_gaps(bars, benchmark).groupBy("symbol").agg(F.count(F.lit(1)).alias("missing_days"))
    report = span.join(missing, "symbol", "left").fillna(0, ["missing_days"])
    expected = F.col("bar_days") + F.col("missing_days")
    return report.select("symbol", "first_date", "last_date", "bar_days", "missing_days",
                         (F.col("bar_days") / expected).alias("coverage"))
