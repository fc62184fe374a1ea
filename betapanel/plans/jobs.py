"""Jobs that publish tables: ingest, the upstream and downstream refreshes, forecasting.

Every table is replaced through :class:`~betapanel.sources.tables.TableStore`,
so a failed job never leaves a half-written table, and every stage reads the
previous stage back from storage: the lineage is cut at each table and a lost
executor only recomputes the current stage.

Checks run after the tables are written. They raise :class:`CheckFailed` after
every check has been reported (``on_violation="raise"``, the default) or only
log (``on_violation="log"``).
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betapanel.functions import BENCHMARK
from betapanel.operators import alerts, forecast, ingest, quality, regime, restatement, returns, risk, seed_history
from betapanel.operators import seed_review as review
from betapanel.sources.schemas import BAR_COLUMNS, BARS
from betapanel.sources.tables import TableStore, stash

log = logging.getLogger(__name__)

RAW = "market_data"
STAGE = "market_data_stage"
SEED = "sector_metadata"
CLEAN = "stg_market_data"
RETURNS = "int_daily_returns"
VOLATILITY = "mart_sector_volatility"
REGIME = "mart_market_regime"
RISK = "mart_risk_reward_scatter"
COMBINED = "mart_forecast_combined"
TRAINING = "sector_volatility_view"
MODEL = "sector_volatility_model"
FORECAST_RAW = "sector_volatility_forecast"
PREDICTION = "sector_volatility_prediction"
QUARANTINE = "quote_quarantine"
REJECTED = "rejected_quotes"
SEED_HISTORY = "sector_metadata_history"
ALERTS = "volatility_alerts"
RESTATED = "market_data_restated"
REVIEWED_SEED = "sector_metadata_reviewed"

# Presentation order of each published table. Publishing sorts each task's
# rows by these keys (no shuffle); ``present`` applies the full order for display.
ORDER = {
    RAW: ("symbol", "date"),
    STAGE: ("symbol", "date"),
    CLEAN: ("symbol", "date"),
    RETURNS: ("symbol", "date"),
    VOLATILITY: ("symbol", "date"),
    REGIME: ("date",),
    RISK: ("date", "symbol"),
    COMBINED: ("symbol", "date"),
    PREDICTION: ("symbol", "date"),
}


def present(df: DataFrame, name: str) -> DataFrame:
    """Rows of a published table in its presentation order (a global sort: display only)."""
    if name == RISK:
        return df.orderBy(F.col("date").desc(), "symbol")
    return df.orderBy(*ORDER.get(name, ()))


def publish(store: TableStore, name: str, df: DataFrame, rows: int | None = None) -> DataFrame:
    """Replace table ``name``, clustering each written file by its presentation keys."""
    return store.replace(name, df, rows=rows, cluster_by=ORDER.get(name, ()))


CHECK_RESULTS = "check_results"


def _check(report: DataFrame, on_violation: str, store: TableStore | None = None) -> None:
    """Record the check report, then raise or log its failures."""
    if store is not None:
        report = store.replace(CHECK_RESULTS, report)
    if on_violation == "raise":
        quality.raise_on_failures(report)
    elif on_violation == "log":
        failed = report.filter(F.col("failures") > 0).collect()
        for r in failed:
            log.warning("check %s %s: %s failure(s)", r["table_name"], r["check_name"], r["failures"])
    else:
        raise ValueError("on_violation must be 'raise' or 'log'")


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# --- ingest ------------------------------------------------------------------

def ensure_tables(store: TableStore) -> None:
    """Create the raw and stage bar tables, empty, if they do not exist yet."""
    for name in (RAW, STAGE):
        store.ensure(name, BARS)


def publish_raw_bars(store: TableStore, batch: DataFrame) -> DataFrame:
    """Stage a cleaned batch, check its keys, then replace the raw bars table.

    The stage is replaced whole (a rerun never doubles rows). The raw table
    is replaced only when the stage has no repeated (symbol, date) and at
    least one row; otherwise the previous raw table stays as it was.
    """
    return _publish_written(store, store.write(STAGE, batch, ORDER[STAGE]))


def _publish_written(store: TableStore, path: str) -> DataFrame:
    """Point the stage, and after the check of its keys the raw table, at one stored batch."""
    batch = store.spark.read.parquet(path)
    counts = quality.key_counts(batch, STAGE, stored=True).first()
    store.point(STAGE, path, counts["total_rows"])
    log.info("staged %d row(s) over %d key(s)", counts["total_rows"], counts["distinct_keys"])
    if counts["duplicated_keys"]:
        raise ingest.IngestError(f"{counts['duplicated_keys']} repeated (symbol, date) key(s) in the stage")
    if not counts["total_rows"]:
        raise ingest.IngestError("no requested symbol has quotes; raw bars left unchanged")
    store.point(RAW, path, counts["total_rows"])
    return batch


def ingest_bars(store: TableStore, landed: DataFrame, requests: DataFrame,
                lookback: int = ingest.DEFAULT_LOOKBACK,
                require_benchmark: str | None = None) -> DataFrame:
    """Landed text quotes of the requested universe to the raw bars table.

    The cleaned batch is written once: the reports and checks below read it,
    and then both the stage and the raw table point at it. Empty requests and
    requested symbols without quotes are reported and skipped; the job fails,
    before any table is replaced, when no requested symbol has quotes or when
    ``require_benchmark`` names a symbol that has none.
    """
    universe = ingest.universe_filter(requests)
    ingest.report_rows(store, "report_empty_requests", ingest.empty_requests(requests),
                       "requests with an empty symbol list")
    path = store.write(STAGE, ingest.ingest_batch(landed, requests, lookback), ORDER[STAGE])
    batch = store.spark.read.parquet(path)
    present = batch.select("symbol").distinct()
    ingest.report_rows(store, "report_missing_symbols", universe.join(present, "symbol", "left_anti"),
                       "requested symbols without quotes (skipped)")
    if batch.isEmpty():
        raise ingest.IngestError("no requested symbol has quotes; no table was replaced")
    if require_benchmark is not None and batch.filter(F.col("symbol") == require_benchmark).isEmpty():
        raise ingest.IngestError(f"benchmark {require_benchmark} has no bars; no table was replaced")
    return _publish_written(store, path)


def stage_load(store: TableStore, batch: DataFrame) -> int:
    """Replace the stage with ``batch`` and return the number of staged rows.

    The replacement is a new version holding exactly ``batch``, so a rerun
    never doubles rows.
    """
    publish(store, STAGE, batch)
    n = store.row_count(STAGE)
    log.info("staged %d row(s)", n)
    return n


def full_refresh(store: TableStore, staged: DataFrame) -> DataFrame:
    """Replace the raw table with one first-landed row per (symbol, date) of ``staged``, unless that is empty."""
    if staged.isEmpty():
        raise ingest.IngestError("nothing is staged; raw bars left unchanged")
    return publish(store, RAW, ingest.full_refresh(staged))


def ingest_wide_downloads(store: TableStore, wide: DataFrame,
                          lookback: int = ingest.DEFAULT_LOOKBACK) -> DataFrame:
    """Multi-ticker download frames to the raw bars table (first download wins)."""
    batch = ingest.lookback_bars(ingest.first_download(ingest.flatten_quotes(wide)), lookback)
    return publish_raw_bars(store, batch)


def quote_quarantine(store: TableStore, landed_with_ids: DataFrame) -> DataFrame:
    """Write every dropped, repaired or nulled landed row, with its rule, to its own table."""
    return store.replace(QUARANTINE, ingest.quote_quarantine(landed_with_ids))


def ingest_files(store: TableStore, landed: DataFrame, seed: DataFrame) -> DataFrame:
    """Every landed file's bars to the raw table, rows without a real date to their own; returns each file's account.

    All symbols and dates are loaded. The seed table is replaced too.
    """
    landed = stash(landed)
    typed, rejected = ingest.typed_or_rejected(landed)
    kept = stash(ingest.dedup_keep_first(typed, then=("file_name",)))
    if kept.isEmpty():
        raise ingest.IngestError("no landed row has a date; raw bars left unchanged")
    rejected = store.replace(REJECTED, rejected)
    publish(store, RAW, kept.select(*BAR_COLUMNS))
    seed_load(store, seed)
    return ingest.file_accounts(landed, rejected, kept)


def seed_load(store: TableStore, seed: DataFrame) -> DataFrame:
    """Replace the seed table with the declared-schema sector dimension, unchanged."""
    return store.replace(SEED, seed.select("symbol", "sector_name", "approx_weight_pct"))


def record_seed(store: TableStore, seed: DataFrame, day: str) -> DataFrame:
    """Bring the stored history of the sector seed up to the load of ``day``."""
    history = store.ensure(SEED_HISTORY, seed_history.VERSIONS)
    return store.replace(SEED_HISTORY, seed_history.next_versions(history, seed_history.one_row_per_symbol(seed), day))


def seed_review(store: TableStore, seed: DataFrame, bars: DataFrame) -> DataFrame:
    """Review the seed and write its accepted rows as a seed of their own, which must pass the seed's declared checks.

    The marts can be built from that table; the seed itself stays as it is.
    """
    found = stash(review.seed_review(seed, bars))
    accepted = store.replace(REVIEWED_SEED, found.filter("status = 'accepted'").select("symbol", "sector_name", "approx_weight_pct"))
    _check(quality.check_suite({SEED: accepted}), "raise")
    return found


def restate_corrections(store: TableStore, landed: DataFrame, bars: DataFrame) -> DataFrame:
    """Write the bars with later corrections to a table of their own and report what they would change."""
    restated = store.replace(RESTATED, restatement.restated_bars(bars, ingest.coerce_types(landed)))
    return restatement.restatement_report(bars, restated)


# --- upstream ----------------------------------------------------------------

def benchmark_rows(bars_or_returns: DataFrame, benchmark: str = BENCHMARK) -> int:
    return bars_or_returns.filter(F.col("symbol") == benchmark).count()


def refresh_upstream(store: TableStore, bars: DataFrame, seed: DataFrame,
                     on_violation: str = "raise") -> DataFrame:
    """Seed, clean bars, daily returns and the volatility mart, then their checks."""
    seed_t = seed_load(store, seed)
    clean = publish(store, CLEAN, returns.clean_bars(bars))
    daily = publish(store, RETURNS, returns.daily_returns(returns.in_series(clean)))
    small = benchmark_rows(daily) <= risk.BENCHMARK_BROADCAST_MAX_ROWS
    vol = publish(store, VOLATILITY, risk.sector_volatility(daily, seed_t, broadcast_benchmark=small))
    report = quality.check_suite({SEED: seed_t, CLEAN: clean, RETURNS: daily, VOLATILITY: vol})
    _check(report, on_violation, store)
    return vol


def refresh_increment(store: TableStore, landed: DataFrame, requests: DataFrame, seed: DataFrame,
                      lookback: int = ingest.DEFAULT_LOOKBACK) -> DataFrame:
    """Apply newly landed quotes to the published bars and volatility mart; return the mart's new rows.

    Only the new landings are parsed. Bars that are published already stay, as
    the earliest landing wins. Of the mart, only rows whose frames hold a new
    bar, or have lost one to the lookback, are computed; after a change of the
    seed, all are. Both tables change in one step once both are written, so a
    run that fails leaves both as they were. A ticker requested only now needs a
    whole ingest.
    """
    bars, mart = store.read(RAW), store.read(VOLATILITY)
    key, rows = ["symbol", "date"], bars.count()
    new = stash(_not_in(ingest.ingest_batch(landed, requests, lookback), bars, rows))
    if new.isEmpty():
        return mart.limit(0)
    merged = store.write(RAW, ingest.lookback_bars(returns.in_series(bars.unionByName(new)), lookback), ORDER[RAW])
    after = store.spark.read.parquet(merged)
    clean = returns.clean_bars(after)
    small = benchmark_rows(after) <= risk.BENCHMARK_BROADCAST_MAX_ROWS
    if _same_rows(store, SEED, seed):
        was, now = (returns.in_series(df.select(key), rows, key).withColumn(name, F.lit(True)) for df, name in ((bars, "was"), (after, "now")))
        changed = stash(was.join(now, key, "full").filter("was IS NULL OR now IS NULL"))
        added, removed = changed.filter("was IS NULL").select(key), changed.filter("now IS NULL").select(key)
        ranges = stash(risk.changed_ranges(mart, added, removed))
        volatility = risk.updated_volatility(mart, clean, ranges, store.read(SEED), broadcast_benchmark=small)
    else:
        volatility = risk.sector_volatility(stash(returns.daily_returns(clean)), seed, broadcast_benchmark=small)
    updated = store.write(VOLATILITY, volatility, ORDER[VOLATILITY])
    result = store.spark.read.parquet(updated)
    store.point_together({RAW: (merged, after.count()), VOLATILITY: (updated, result.count())})
    return _not_in(result, mart, rows)


def _not_in(df: DataFrame, published: DataFrame, rows: int) -> DataFrame:
    """Rows of ``df`` whose symbol and date ``published`` lacks; no task joins more of them as the tables grow.

    ``rows`` is about how many there are. Spark would move an anti join below the
    dealing-out of its rows, so this is an outer join.
    """
    key = ("symbol", "date")
    known = returns.in_series(published.select(*key), rows, key).distinct().withColumn("known", F.lit(True))
    return returns.in_series(df, rows, key).join(known, [*key], "left").filter("known IS NULL").select(df.columns)


def volatility_alerts(store: TableStore, bars: DataFrame) -> DataFrame:
    """Find volatility spikes in the bars and add those not raised before to the alerts table.

    However often the job runs, that table has an alert once, with the time at
    which it was raised. Returns all alerts that the bars give.
    """
    found = stash(alerts.volatility_alerts(stash(alerts.adjusted_returns(returns.split_adjusted_bars(bars)))))
    raised = store.ensure(ALERTS, found.withColumn("raised_at", F.current_timestamp()).schema)
    new = found.join(raised, ["symbol", "date"], "left_anti").withColumn("raised_at", F.current_timestamp())
    if n := new.count():
        store.replace(ALERTS, raised.unionByName(new))
        log.warning("%d new volatility alert(s), listed in table %s", n, ALERTS)
    return found


def _same_rows(store: TableStore, name: str, rows: DataFrame) -> bool:
    """Whether a small published table holds exactly these rows."""
    if not store.exists(name):
        return False
    published = store.read(name)
    rows = rows.select(published.columns)
    return published.exceptAll(rows).isEmpty() and rows.exceptAll(published).isEmpty()


# --- forecasting -------------------------------------------------------------

def beta_forecast_train(store: TableStore, volatility: DataFrame, as_of: _dt.date | str,
                        train_days: int = forecast.DEFAULT_TRAIN_DAYS,
                        on_error: str = "skip") -> DataFrame:
    """Store the training rows and one fitted model row per symbol."""
    training = store.replace(TRAINING, forecast.training_window(volatility, as_of, train_days))
    return store.replace(MODEL, forecast.forecast_train(returns.in_series(training), on_error))


def beta_forecast_predict(store: TableStore, periods: int = forecast.DEFAULT_PERIODS,
                          level: float = forecast.DEFAULT_LEVEL) -> DataFrame:
    """Forecast from the stored model; replace the raw forecast and prediction tables."""
    model = store.read(MODEL)
    raw = store.replace(FORECAST_RAW, forecast.to_forecast_raw(forecast.forecast_predict(model, periods, level)))
    return publish(store, PREDICTION, forecast.forecast_normalize(raw))


# --- downstream --------------------------------------------------------------

@dataclass
class DownstreamResult:
    risk: DataFrame
    regime: DataFrame
    combined: DataFrame
    counts: list[tuple[str, int]]


def build_downstream(store: TableStore, bars: DataFrame, volatility: DataFrame,
                     predictions: DataFrame, seed: DataFrame) -> DownstreamResult:
    """Write the risk/reward, regime and combined marts; the three jobs run concurrently."""
    clean = returns.clean_bars(bars)
    with ThreadPoolExecutor(max_workers=3) as pool:
        risk_f = pool.submit(publish, store, RISK, risk.risk_reward(returns.horizon_return(clean), volatility, seed))
        regime_f = pool.submit(publish, store, REGIME, regime.market_regime(volatility))
        combined_f = pool.submit(publish, store, COMBINED,
                                 forecast.forecast_combined(volatility, predictions, seed))
        risk_t, regime_t, combined_t = risk_f.result(), regime_f.result(), combined_f.result()
    counts = [(name, store.row_count(name)) for name in (RISK, REGIME, COMBINED)]
    return DownstreamResult(risk_t, regime_t, combined_t, counts)


def refresh_downstream(store: TableStore, bars: DataFrame, volatility: DataFrame,
                       predictions: DataFrame, seed: DataFrame,
                       on_violation: str = "raise") -> DataFrame:
    """Risk/reward, regime and combined marts, then their checks; returns row counts."""
    out = build_downstream(store, bars, volatility, predictions, seed)
    report = quality.check_suite({RISK: out.risk, REGIME: out.regime, COMBINED: out.combined})
    _check(report, on_violation, store)
    return _counts_frame(store.spark, out.counts)


def refresh_forecast(store: TableStore, as_of: _dt.date | str, on_violation: str = "raise") -> DataFrame:
    """Train and predict on the published volatility mart, then rebuild and check the marts that show the result."""
    beta_forecast_train(store, store.read(VOLATILITY), as_of)
    beta_forecast_predict(store)
    refresh_published_downstream(store, on_violation)
    return store.read(COMBINED)


def refresh_published_downstream(store: TableStore, on_violation: str = "raise") -> DataFrame:
    """:func:`refresh_downstream` over the tables that earlier jobs published."""
    return refresh_downstream(store, *map(store.read, (RAW, VOLATILITY, PREDICTION, SEED)), on_violation)


def refresh_marts(store: TableStore, landed: DataFrame, requests: DataFrame, seed: DataFrame,
                  as_of: _dt.date | str | None = None, on_violation: str = "raise") -> DataFrame:
    """Every mart from landed quotes and the seed, with forecasts and all checks.

    Fails before any table is replaced when the benchmark has no bars. The
    volatility mart is written once and read back by everything after it.
    ``as_of`` defaults to the day after the newest bar.
    """
    bars = ingest_bars(store, landed, requests, require_benchmark=BENCHMARK)
    n_bench = benchmark_rows(bars)
    as_of = as_of or forecast.default_as_of(bars)
    seed_t = seed_load(store, seed)
    clean = publish(store, CLEAN, returns.clean_bars(bars))
    daily = publish(store, RETURNS, returns.daily_returns(returns.in_series(clean)))
    small = n_bench <= risk.BENCHMARK_BROADCAST_MAX_ROWS
    vol = publish(store, VOLATILITY, risk.sector_volatility(daily, seed_t, broadcast_benchmark=small))

    def forecast_and_combine() -> tuple[DataFrame, DataFrame]:
        beta_forecast_train(store, vol, as_of)
        preds = beta_forecast_predict(store)
        return preds, publish(store, COMBINED, forecast.forecast_combined(vol, preds, seed_t))

    # The forecast chain, the risk/reward mart and the regime mart only share
    # the stored volatility mart, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        combined_f = pool.submit(forecast_and_combine)
        risk_f = pool.submit(publish, store, RISK,
                             risk.risk_reward(returns.horizon_return(returns.in_series(clean)), vol, seed_t))
        regime_f = pool.submit(publish, store, REGIME, regime.market_regime(vol))
        (_, combined_t), risk_t, regime_t = combined_f.result(), risk_f.result(), regime_f.result()
    out = DownstreamResult(risk_t, regime_t, combined_t, [])
    counts = [(name, store.row_count(name)) for name in (VOLATILITY, PREDICTION, REGIME, RISK, COMBINED)]
    report = quality.check_suite(
        {SEED: seed_t, CLEAN: clean, RETURNS: daily, VOLATILITY: vol,
         REGIME: out.regime, RISK: out.risk, COMBINED: out.combined},
        market_data=bars)
    _check(report, on_violation, store)
    return _counts_frame(store.spark, counts)
