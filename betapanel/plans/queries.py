"""Named queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds
``landed_quotes``, ``ingest_requests``, ``sector_metadata``, ``forecast_raw``
and ``wide_downloads`` (one Parquet file each) and returns a DataFrame.
Queries that correspond to a job publish their tables to the session's
warehouse store (see :func:`betapanel.sources.tables.default_store`) and
return what they published, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betapanel.operators import factors, forecast, ingest, outcomes, quality, regime, returns, risk
from betapanel.plans import jobs, named_tables
from betapanel.plans.derived import Derived
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import default_store, stash

#: Day that the named queries run for; jobs take it as an argument.
AS_OF = "2026-01-01"

# --- sources and ingest ------------------------------------------------------


def quote_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quote rows as text, with their arrival time."""
    return ingest.quote_scan(Inputs(spark, data_dir).quotes())


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bar columns for every landed row."""
    return ingest.coerce_types(Inputs(spark, data_dir).quotes())


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated ticker universe of every request; empty requests are reported."""
    requests = Inputs(spark, data_dir).requests()
    ingest.report_rows(default_store(spark), "report_empty_requests", ingest.empty_requests(requests),
                       "requests with an empty symbol list")
    return ingest.universe_filter(requests)


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested tickers with no landed quotes; requests with none at all are reported."""
    inp = Inputs(spark, data_dir)
    universe = ingest.universe_filter(inp.requests())
    missing = stash(ingest.missing_symbols(universe, inp.quotes()))  # the report and the result share one scan
    ingest.report_rows(default_store(spark), "report_failed_requests", ingest.all_missing_requests(universe, missing),
                       "requests all of whose symbols are missing (failed)")
    return missing


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.duplicate_keys(ingest.coerce_types(Inputs(spark, data_dir).quotes()))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dedup_keep_first(ingest.coerce_types(Inputs(spark, data_dir).quotes()))


def dedup_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dedup_row_number(ingest.coerce_types(Inputs(spark, data_dir).quotes()))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.distinct_rows(ingest.coerce_types(Inputs(spark, data_dir).quotes()))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw bars table with one first-landed row per key of every landed row."""
    parsed = ingest.coerce_types(Inputs(spark, data_dir).quotes())
    return jobs.full_refresh(default_store(spark), parsed)


def lookback_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest 2200 bars per symbol of the fully refreshed raw table."""
    parsed = ingest.coerce_types(Inputs(spark, data_dir).quotes())
    return ingest.lookback_bars(ingest.full_refresh(parsed))


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole daily ingest to the raw bars table."""
    inp = Inputs(spark, data_dir)
    return jobs.ingest_bars(default_store(spark), inp.quotes(), inp.requests())


def stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stage with the cleaned batch and report the staged row count."""
    inp = Inputs(spark, data_dir)
    n = jobs.stage_load(default_store(spark), ingest.ingest_batch(inp.quotes(), inp.requests()))
    return spark.createDataFrame([(n,)], "row_count bigint")


def check_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key counts of the parsed landings and of the ingested raw bars."""
    inp = Inputs(spark, data_dir)
    stage = ingest.coerce_types(inp.quotes()).filter(F.col("date").isNotNull())
    return quality.check_no_duplicates(stage, Derived(inp).bars)


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row the ingest drops, repairs or nulls, written to its own table."""
    return jobs.quote_quarantine(default_store(spark), Inputs(spark, data_dir).quotes(with_row_id=True))


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.flatten_quotes(Inputs(spark, data_dir).wide())


def ingest_wide_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-ticker download frames to the raw bars table."""
    return jobs.ingest_wide_downloads(default_store(spark), Inputs(spark, data_dir).wide())


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the seed table with the sector dimension, unchanged."""
    return jobs.seed_load(default_store(spark), Inputs(spark, data_dir).seed())


def seed_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which seed rows can be used, and which instruments a person must still correct or add."""
    inp = Inputs(spark, data_dir)
    return jobs.seed_review(default_store(spark), inp.seed(), Derived(inp).bars)


def restate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the provider's later corrections would change in the ingested bars."""
    inp = Inputs(spark, data_dir)
    return jobs.restate_corrections(default_store(spark), inp.quotes(), Derived(inp, reuse=("bars",)).bars)


# --- returns and risk ----------------------------------------------------------


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(Inputs(spark, data_dir)).clean


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.previous_close(Derived(Inputs(spark, data_dir)).clean)


def lagged_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.lagged_close(Derived(Inputs(spark, data_dir)).clean)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(Inputs(spark, data_dir)).daily


def horizon_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(Inputs(spark, data_dir)).horizon


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes of the ingested bars without the jumps of share splits."""
    return returns.split_adjusted_bars(Derived(Inputs(spark, data_dir)).bars)


def volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an instrument moved far more than usual, with the market's move."""
    return jobs.volatility_alerts(default_store(spark), Derived(Inputs(spark, data_dir)).bars)


def sector_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent factors behind the core sector funds' returns."""
    return factors.return_factors(Derived(Inputs(spark, data_dir)).daily)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.bar_gaps(Derived(Inputs(spark, data_dir), reuse=("bars",)).bars)


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, benchmark trading days missing inside its own range, and its coverage."""
    return risk.bar_gap_report(Derived(Inputs(spark, data_dir), reuse=("bars",)).bars)


def benchmark_align(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.benchmark_align(Derived(Inputs(spark, data_dir)).stored_daily)


def rolling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.rolling_moments(risk.benchmark_align(Derived(Inputs(spark, data_dir)).stored_daily, series=True))


def rolling_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.rolling_covariance(Derived(Inputs(spark, data_dir)).stored_daily)


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.rolling_beta(Derived(Inputs(spark, data_dir)).stored_daily)


def weighted_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(Inputs(spark, data_dir))
    return risk.weighted_impact(risk.rolling_beta(d.stored_daily), d.seed).select(
        "symbol", "date", "rolling_beta", "approx_weight_pct", "weighted_impact")


def sector_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volatility mart over freshly ingested bars."""
    return Derived(Inputs(spark, data_dir)).volatility


def sector_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(Inputs(spark, data_dir))
    return risk.sector_enrich(d.bars, d.seed)


def risk_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(Inputs(spark, data_dir), reuse=("clean",))
    return risk.risk_attach(d.horizon, d.volatility, d.rows)


def risk_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(Inputs(spark, data_dir), reuse=("clean",)).risk_reward


def investment_type_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What instruments of each investment type returned over the next 90 bars."""
    d = Derived(Inputs(spark, data_dir), reuse=("bars", "clean"))
    return outcomes.investment_type_outcomes(d.risk_reward, outcomes.next_returns(stash(returns.split_adjusted_bars(d.bars))))


# --- regime and roll-ups -------------------------------------------------------


def basket_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.basket_average(Derived(Inputs(spark, data_dir)).volatility)


def cross_section_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.cross_section_mean(Derived(Inputs(spark, data_dir)).volatility)


def sentiment_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.sentiment_spread(Derived(Inputs(spark, data_dir)).volatility)


def bubble_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.bubble_ratio(Derived(Inputs(spark, data_dir)).volatility)


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(Inputs(spark, data_dir)).market_regime


def market_regime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the market was offensive or defensive, and for how long."""
    return regime.regime_episodes(Derived(Inputs(spark, data_dir)).market_regime)


def sector_beta_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.sector_beta_matrix(Derived(Inputs(spark, data_dir)).volatility)


def sector_risk_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.sector_risk_contribution(Derived(Inputs(spark, data_dir)).volatility_weighted)


def index_risk_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.index_risk_by_date(Derived(Inputs(spark, data_dir)).volatility_weighted)


def latest_risk_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.latest_risk_snapshot(Derived(Inputs(spark, data_dir), reuse=("clean",)).risk_reward)


def investment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.investment_type_mix(Derived(Inputs(spark, data_dir), reuse=("clean",)).risk_reward)


# --- forecasting ---------------------------------------------------------------


def training_window(spark: SparkSession, data_dir: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    d = Derived(Inputs(spark, data_dir), reuse=("bars",))
    return forecast.training_window(d.volatility, as_of)


def beta_forecast_train(spark: SparkSession, data_dir: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Store the training rows and one fitted beta model per instrument."""
    d = Derived(Inputs(spark, data_dir), reuse=("bars",))
    model = jobs.beta_forecast_train(default_store(spark), d.volatility, as_of)
    return model.select("symbol", "n_points", "first_date", "last_date")


def beta_forecast_predict(spark: SparkSession, data_dir: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Train, then forecast 30 days per instrument and store the normalized predictions."""
    beta_forecast_train(spark, data_dir, as_of)
    return jobs.beta_forecast_predict(default_store(spark))


def beta_forecast_backtest(spark: SparkSession, data_dir: str,
                           as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Hold out each instrument's last 30 days of betas and score the forecaster on them."""
    d = Derived(Inputs(spark, data_dir), reuse=("bars",))
    training = forecast.training_window(d.volatility, as_of)
    return forecast.forecast_backtest(training)


def forecast_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(Inputs(spark, data_dir)).predictions


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.last_observation(Derived(Inputs(spark, data_dir)).volatility)


def history_seam(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.history_seam(Derived(Inputs(spark, data_dir), reuse=("volatility",)).volatility)


def forecast_after_seam(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(Inputs(spark, data_dir))
    return forecast.forecast_after_seam(d.volatility, d.predictions, d.seed)


def forecast_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return Derived(Inputs(spark, data_dir), reuse=("volatility",)).combined


def check_forecast_after_history(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(Inputs(spark, data_dir))
    return forecast.check_forecast_after_history(d.volatility, d.predictions)


def stale_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(Inputs(spark, data_dir))
    return forecast.stale_prediction_report(d.volatility, d.predictions)


# --- quality -------------------------------------------------------------------


def _checked(spark: SparkSession, data_dir: str) -> Derived:
    # Stages the checks (or several later stages) read more than once are stored once.
    return Derived(Inputs(spark, data_dir),
                   reuse=("bars", "clean", "daily", "volatility", "risk_reward", "market_regime", "combined"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_checked(spark, data_dir).published_tables())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(Inputs(spark, data_dir), reuse=("clean", "volatility", "market_regime", "combined"))
    return quality.check_unique(d.published_tables(tuple(quality.UNIQUE)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Derived(Inputs(spark, data_dir), reuse=("clean", "volatility"))
    return quality.check_accepted_values(d.published_tables(tuple(quality.ACCEPTED_VALUES)))


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of all 32 declared checks over every published table."""
    d = _checked(spark, data_dir)
    return quality.check_suite(d.published_tables(), market_data=d.bars)


def test_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the seed, clean bars, daily returns and the volatility mart."""
    return quality.check_suite(_checked(spark, data_dir).published_tables(quality.UPSTREAM_TABLES))


def test_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the regime, risk/reward and combined marts."""
    return quality.check_suite(_checked(spark, data_dir).published_tables(quality.DOWNSTREAM_TABLES))


# --- refresh jobs ----------------------------------------------------------------
#
# The refresh queries return what they published. Their checks' results are
# written to the ``check_results`` table and violations are logged; pass
# ``on_violation="raise"`` (the default of the jobs themselves and of the
# command line) to fail the run instead.


def refresh_upstream(spark: SparkSession, data_dir: str, on_violation: str = "log") -> DataFrame:
    """Ingest, then rebuild the seed, clean bars, returns and volatility mart, and check them."""
    inp = Inputs(spark, data_dir)
    store = default_store(spark)
    bars = jobs.ingest_bars(store, inp.quotes(), inp.requests())
    return jobs.refresh_upstream(store, bars, inp.seed(), on_violation)


def refresh_downstream(spark: SparkSession, data_dir: str, on_violation: str = "log") -> DataFrame:
    """Rebuild and check the risk/reward, regime and combined marts; return their row counts."""
    inp = Inputs(spark, data_dir)
    store = default_store(spark)
    bars = jobs.ingest_bars(store, inp.quotes(), inp.requests())
    vol = jobs.refresh_upstream(store, bars, inp.seed(), on_violation="log")
    return jobs.refresh_downstream(store, bars, vol, Derived(inp).predictions, inp.seed(), on_violation)


def refresh_marts(spark: SparkSession, data_dir: str, as_of: _dt.date | str = AS_OF,
                  on_violation: str = "log") -> DataFrame:
    """All marts, forecasts and checks in one job; returns row counts per table."""
    inp = Inputs(spark, data_dir)
    return jobs.refresh_marts(default_store(spark), inp.quotes(), inp.requests(), inp.seed(), as_of,
                              on_violation)


def refresh_forecast(spark: SparkSession, data_dir: str, as_of: _dt.date | str = AS_OF,
                     on_violation: str = "log") -> DataFrame:
    """Publish the volatility mart, then run the forecast job on it alone; returns the combined mart."""
    refresh_upstream(spark, data_dir)
    return jobs.refresh_forecast(default_store(spark), as_of, on_violation)


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables, name them in the catalog and count the rows behind each name."""
    refresh_downstream(spark, data_dir)
    store = default_store(spark)
    jobs.publish(store, jobs.PREDICTION, Derived(Inputs(spark, data_dir)).predictions)
    return named_tables.publish_names(store)
