"""Tables derived from the inputs, composed lazily without publishing anything.

These are the relations the marts are defined over. A query that reads one
relation several times (the checks read every table, the combined mart reads
the volatility mart twice) names it in ``reuse``: that stage is written
once to the session's checkpoint folder, which also cuts the lineage, and every
later stage builds on the stored copy. Jobs in :mod:`betapanel.plans.jobs`
publish the same relations as tables instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from betapanel.operators import forecast, ingest, regime, returns, risk
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import stash

ALL_STAGES = ("bars", "clean", "daily", "volatility", "horizon", "risk_reward", "market_regime",
              "combined")


class Derived:
    """Lazily built stages of the mart pipeline over one data folder."""

    def __init__(self, inp: Inputs, reuse: tuple[str, ...] = ()):
        self.inp = inp
        self.reuse = set(ALL_STAGES if reuse == ("all",) else reuse)

    def _keep(self, name: str, df: DataFrame, always: bool = False) -> DataFrame:
        return stash(df) if always or name in self.reuse else df

    @cached_property
    def seed(self) -> DataFrame:
        return self.inp.seed()

    @cached_property
    def rows(self) -> int:
        """How many quotes have landed; no stage has many more rows."""
        return self.inp.quotes().count()

    @cached_property
    def bars(self) -> DataFrame:
        """The cleaned ingest batch: what the raw bars table holds after an ingest."""
        return self._keep("bars", ingest.ingest_batch(self.inp.quotes(), self.inp.requests()))

    @cached_property
    def clean(self) -> DataFrame:
        return self._keep("clean", returns.clean_bars(self.bars, self.rows))

    @cached_property
    def _series(self) -> DataFrame:
        """Clean bars dealt out by symbol, which a stored copy of them has lost."""
        return returns.in_series(self.clean, self.rows) if "clean" in self.reuse else self.clean

    @cached_property
    def daily(self) -> DataFrame:
        return self._keep("daily", returns.daily_returns(self._series))

    @cached_property
    def stored_daily(self) -> DataFrame:
        """Daily returns stored once.

        The rolling mart reads returns twice (instruments, and the benchmark
        side of the alignment); without a stored copy Catalyst pushes each
        side's symbol filter down to the scan and the whole ingest runs twice.
        The benchmark side then reads only the benchmark's rows.
        """
        return self.daily if "daily" in self.reuse else self._keep("daily", self.daily, always=True)

    @cached_property
    def volatility_weighted(self) -> DataFrame:
        """The volatility mart with the seed weight behind each impact."""
        return self._keep("volatility", risk.sector_volatility(self.stored_daily, self.seed, keep_weight=True))

    @cached_property
    def volatility(self) -> DataFrame:
        return self.volatility_weighted.drop("approx_weight_pct")

    @cached_property
    def horizon(self) -> DataFrame:
        return self._keep("horizon", returns.horizon_return(self._series))

    @cached_property
    def risk_reward(self) -> DataFrame:
        return self._keep("risk_reward", risk.risk_reward(self.horizon, self.volatility, self.seed, rows=self.rows))

    @cached_property
    def market_regime(self) -> DataFrame:
        return self._keep("market_regime", regime.market_regime(self.volatility))

    @cached_property
    def predictions(self) -> DataFrame:
        return forecast.forecast_normalize(self.inp.forecast_raw())

    @cached_property
    def combined(self) -> DataFrame:
        return self._keep("combined", forecast.forecast_combined(self.volatility, self.predictions, self.seed))

    def published_tables(self, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
        """Tables the quality checks cover, under their published names (all by default)."""
        stage = {
            "sector_metadata": "seed",
            "stg_market_data": "clean",
            "int_daily_returns": "daily",
            "mart_sector_volatility": "volatility",
            "mart_market_regime": "market_regime",
            "mart_risk_reward_scatter": "risk_reward",
            "mart_forecast_combined": "combined",
        }
        return {name: getattr(self, attr) for name, attr in stage.items() if names is None or name in names}
