"""Market-risk analytics on Spark.

From landed daily price bars the package cleans and deduplicates quotes,
computes daily and horizon returns, rolling covariance and beta of every
instrument against a benchmark index, weights each instrument's contribution to
index risk, tracks offensive versus defensive regimes, classifies instruments by
risk and reward, forecasts each beta series with prediction intervals, and runs
data-quality checks on every published table.

Subpackages:

- ``functions``: column expressions (parsing, safe division, labels).
- ``sources``: declared schemas, readers, and the versioned table store.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: whole jobs and named queries over a folder of input tables.
- ``streaming``: continuous ingest of landed quote files.
"""

__version__ = "0.1.0"
