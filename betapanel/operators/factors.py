"""Independent factors behind a group of instruments' returns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betapanel.operators.regime import CORE_FUNDS


def return_factors(returns: DataFrame, funds=CORE_FUNDS) -> DataFrame:
    """Principal components of the funds' daily returns: one row per factor and fund.

    Only dates on which every fund has a return count; with fewer than two of
    them there are no rows. Spark computes the covariances in one aggregation;
    only their matrix, one number for each pair of funds, comes to the driver.
    A factor's variance below a billionth of the total is given as 0.
    """
    by_date = (returns.filter(F.col("symbol").isin(list(funds))).groupBy("date")
               .agg(*[F.max(F.when(F.col("symbol") == f, F.col("daily_return"))).alias(f) for f in funds])
               .dropna(subset=list(funds)))
    pairs = [(i, j) for i in range(len(funds)) for j in range(i, len(funds))]
    found = by_date.agg(F.count("*").alias("dates"),
                        *[F.covar_samp(funds[i], funds[j]).alias(f"c_{i}_{j}") for i, j in pairs]).first()
    rows = []
    if found["dates"] >= 2:
        covariance = np.zeros((len(funds), len(funds)))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = found[f"c_{i}_{j}"]
        variances, loadings = np.linalg.eigh(covariance)
        total = float(np.trace(covariance))
        for factor, at in enumerate(np.argsort(-variances, kind="stable"), 1):
            variance = float(variances[at]) if variances[at] > 1e-9 * total else 0.0
            rows += [(factor, fund, variance, variance / total if total else None, float(loadings[i, at]))
                     for i, fund in enumerate(funds)]
    return returns.sparkSession.createDataFrame(
        rows, "factor bigint, symbol string, variance double, explained_share double, loading double")
