"""Keep the raw bars table current while quote files land.

A file stream reads only files it has not seen (its progress lives in the
query's checkpoint folder). Each micro-batch is parsed, restricted to the
requested universe and reduced to one candidate per (symbol, date); the
candidates are merged with the bars already kept by the same first-landed
rule the batch ingest uses, capped at the lookback, and published as a new
version of the raw table.

The merge is exact because every step is a "minimum" or a "top N": the
first-landed row of a key over all files equals the first-landed row of
(previous winner, new candidates), and the latest N dates of a symbol over
all files equal the latest N of (previous latest N, new dates). So a file
processed later but landed earlier still wins its keys, and the final table
does not depend on how files were grouped into micro-batches.

The merge is also idempotent: replaying a micro-batch after a crash (state
published, progress not yet recorded) yields the same state. Together with
the checkpoint this gives exactly-once results across stops and restarts.

The bars of all landed symbols are kept as the stream's state, apart from the raw
table that other jobs replace too. The raw table is published from it whole, for
the symbols requested by then. The state is stored in hash buckets of the symbol. A micro-batch reads and
rewrites only the buckets its files touch; the new table version points the
other buckets at their existing files, so the cost of a micro-batch follows the
symbols it carries, not the size of the table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from betapanel.operators import ingest
from betapanel.sources import schemas
from betapanel.sources.tables import TableStore

log = logging.getLogger(__name__)

RAW = "market_data"
STATE = "quote_state"
STATE_BUCKETS = "quote_state_buckets"
# The state keeps each bar's landing time and batch, so later files can be
# compared with the bar already kept.
STATE_COLUMNS = [*schemas.BAR_COLUMNS, "landed_at", "batch_id"]
DEFAULT_BUCKETS = 64
#: Landed files that one micro-batch takes, by their size in bytes.
DEFAULT_BATCH = 16 << 30


def symbol_bucket(buckets: int = DEFAULT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets))


def merge_candidates(state: DataFrame | None, candidates: DataFrame,
                     lookback: int = ingest.DEFAULT_LOOKBACK) -> DataFrame:
    """New state: first-landed row per key over state and candidates, latest N per symbol."""
    rows = candidates.select(*STATE_COLUMNS)
    if state is not None:
        rows = state.select(*STATE_COLUMNS).unionByName(rows)
    winners = ingest.dedup_keep_first(rows).select(*STATE_COLUMNS)
    return ingest.lookback_bars(winners, lookback)


def _batch_candidates(batch: DataFrame) -> DataFrame:
    parsed = ingest.coerce_types(batch).filter(F.col("date").isNotNull())
    return ingest.dedup_keep_first(parsed).select(*STATE_COLUMNS)


def publish_raw(store: TableStore, requests: DataFrame) -> DataFrame:
    """Replace the raw bars table by the state's bars of all symbols requested by now."""
    if not store.exists(STATE):
        return store.ensure(RAW, schemas.BARS)
    universe = ingest.universe_filter(requests).select("symbol").distinct()
    return store.replace(RAW, store.read(STATE).join(universe, "symbol", "left_semi").select(*schemas.BAR_COLUMNS))


def _check_buckets(store: TableStore, buckets: int) -> None:
    """Remember the state's number of buckets; another one would split symbols between old and new buckets."""
    if not store.exists(STATE_BUCKETS):
        store.replace(STATE_BUCKETS, store.spark.range(1).select(F.lit(buckets).alias("buckets")), rows=1)
    elif (known := store.read(STATE_BUCKETS).first()["buckets"]) != buckets:
        raise ValueError(f"the stream's state has {known} buckets, not {buckets}")


def start_quote_stream(spark: SparkSession, landing_path: str, requests: DataFrame, store: TableStore,
                       checkpoint_location: str, fmt: str = "parquet",
                       lookback: int = ingest.DEFAULT_LOOKBACK, max_bytes_per_trigger: int = DEFAULT_BATCH,
                       available_now: bool = True, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start the ingest stream over ``landing_path``.

    ``available_now`` processes every file present and stops (a scheduled
    catch-up run), and the caller then publishes the raw table; otherwise the
    query keeps polling for new files and publishes after each micro-batch.
    """
    _check_buckets(store, buckets)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        candidates = _batch_candidates(batch).withColumn("bucket", symbol_bucket(buckets))
        # At most `buckets` values.
        touched = [r[0] for r in candidates.select("bucket").distinct().collect()]
        if not touched:
            return
        state = store.read_parts(STATE, touched)
        merged = merge_candidates(state, candidates.drop("bucket"), lookback)
        store.replace_parts(STATE, merged.withColumn("bucket", symbol_bucket(buckets)), "bucket", touched)
        if not available_now:
            publish_raw(store, requests)
        log.info("micro-batch %d merged into %d bucket(s)", epoch_id, len(touched))

    # Landing folders nest by day, so new files are looked up recursively.
    reader = (spark.readStream.schema(schemas.LANDED_QUOTES).format(fmt)
              .option("recursiveFileLookup", "true")
              .option("maxBytesPerTrigger", max_bytes_per_trigger))
    if fmt == "csv":
        reader = reader.options(**schemas.CSV_OPTIONS)
    writer = (reader.load(landing_path).writeStream
              .foreachBatch(merge)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quote_stream_ingest(spark: SparkSession, landing_path: str, requests: DataFrame, store: TableStore,
                        checkpoint_location: str, fmt: str = "parquet",
                        lookback: int = ingest.DEFAULT_LOOKBACK, max_bytes_per_trigger: int = DEFAULT_BATCH) -> DataFrame:
    """Catch up on every landed file, then return the raw bars table."""
    query = start_quote_stream(spark, landing_path, requests, store, checkpoint_location, fmt,
                               lookback, max_bytes_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return publish_raw(store, requests)
