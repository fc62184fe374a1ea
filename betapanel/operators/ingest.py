"""Landed quotes to typed, deduplicated daily bars.

Skew: the benchmark is in every landing batch and re-landed batches repeat
their last bars, so a single (symbol, date) can have many copies. Every
per-key step below is therefore an aggregation (``groupBy().agg(min(struct))``)
rather than a ranking window: Spark combines copies inside each map task
before the shuffle, so a hot key reaches the reducer as at most one row per
input partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betapanel.functions import (
    nan_to_null,
    normalize_symbol,
    parse_date_strict,
    parse_date_text,
    parse_number,
    parse_volume,
)
from betapanel.operators.returns import in_series
from betapanel.sources.schemas import BAR_COLUMNS
from betapanel.sources.tables import TableStore

log = logging.getLogger(__name__)

PRICE_FIELDS = ("open", "high", "low", "close")
VALUE_FIELDS = PRICE_FIELDS + ("volume",)
DEFAULT_LOOKBACK = 2200


class IngestError(RuntimeError):
    """The ingest cannot produce a trustworthy raw bars table."""


def quote_scan(landed: DataFrame) -> DataFrame:
    """Landed rows unchanged, with the landing time as ``arrival``."""
    return landed.select("batch_id", "file_name", F.col("landed_at").alias("arrival"),
                         "symbol", "date", "open", "high", "low", "close", "volume")


def coerce_types(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bar columns, one output row per landed row.

    Symbols are trimmed and upper-cased, the date is the first ten characters
    (present but unreadable text raises), prices become finite doubles or NULL
    and volume is rounded half away from zero.
    """
    return landed.select(
        "batch_id", "landed_at",
        normalize_symbol("symbol").alias("symbol"),
        parse_date_strict("date").alias("date"),
        parse_number("open").alias("open"),
        parse_number("close").alias("close"),
        parse_number("low").alias("low"),
        parse_number("high").alias("high"),
        parse_volume("volume").alias("volume"),
        *keep,
    )


_LAST_DOUBLE = float("inf")
_LAST_LONG = (1 << 63) - 1


def _last_value(field: str) -> F.Column:
    """Stands for NULL in a minimum, so that NULL comes last: parsed prices are finite, volumes below the largest long."""
    return F.lit(_LAST_LONG if field == "volume" else _LAST_DOUBLE)


def _nulls_last(*fields: str) -> list:
    return [F.coalesce(F.col(f), _last_value(f)).alias(f) for f in fields]


def _values_of(winner: str) -> list:
    """The price and volume columns of a winning struct, with their NULLs back."""
    return [F.nullif(F.col(f"{winner}.{f}"), _last_value(f)).alias(f) for f in ("open", "close", "low", "high", "volume")]


def dedup_keep_first(parsed: DataFrame, keep: tuple[str, ...] = (), then: tuple[str, ...] = ()) -> DataFrame:
    """One row per (symbol, date): the first landed copy, and how many copies there were.

    Order: earliest ``landed_at``, then smallest ``batch_id``, then smallest
    close with NULL last, then the columns in ``then``; the remaining values only break exact ties so the
    choice never depends on file order. Rows without a date are dropped. ``keep`` and ``then`` are returned too.
    """
    order = F.struct("landed_at", "batch_id", *_nulls_last("close"), *then, *_nulls_last("open", "high", "low", "volume"), *keep)
    winners = (parsed.filter(F.col("date").isNotNull())
               .groupBy("symbol", "date")
               .agg(F.min(order).alias("w"), F.count(F.lit(1)).alias("copies")))
    return winners.select("symbol", "date", *_values_of("w"), "w.landed_at", "w.batch_id", "copies",
                          *[F.col(f"w.{c}") for c in (*then, *keep)])


def dedup_row_number(parsed: DataFrame) -> DataFrame:
    """One row per (symbol, date) by a total value order, independent of arrival.

    The survivor has the smallest open, then high, low, close and volume, NULLs
    last at each step, so the result is the same for any file order or
    partitioning.
    """
    return (parsed.filter(F.col("date").isNotNull())
            .groupBy("symbol", "date")
            .agg(F.min(F.struct(*_nulls_last("open", "high", "low", "close", "volume"))).alias("w"))
            .select("symbol", "date", *_values_of("w")))


def distinct_rows(parsed: DataFrame) -> DataFrame:
    """Whole-row distinct of dated bars: exact repeats collapse, conflicts survive."""
    return parsed.filter(F.col("date").isNotNull()).select(*BAR_COLUMNS).distinct()


def duplicate_keys(parsed: DataFrame) -> DataFrame:
    """Every dated (symbol, date) with more than one parsed row, and its row count."""
    return (parsed.filter(F.col("date").isNotNull())
            .groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def lookback_bars(bars: DataFrame, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Each symbol's latest ``lookback`` bars, counting rows rather than days.

    Input bars are unique per (symbol, date), so a symbol's window partition
    holds at most one row per trading day whatever the number of landings.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (bars.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= lookback).drop("_rank"))


def universe_filter(requests: DataFrame) -> DataFrame:
    """One row per request and distinct requested ticker (trimmed, upper-cased, non-empty)."""
    items = requests.select("request_id", F.explode(F.split("symbols", ",")).alias("item"))
    return (items.select("request_id", normalize_symbol("item").alias("symbol"))
            .filter(F.col("symbol") != "").distinct())


def empty_requests(requests: DataFrame) -> DataFrame:
    """Requests whose ticker list has no non-empty item; they are errors."""
    return requests.join(universe_filter(requests), "request_id", "left_anti").select(
        "request_id", "requested_at", "symbols")


def quoted_symbols(landed: DataFrame) -> DataFrame:
    """Distinct normalised tickers that have at least one landed row."""
    return landed.select(normalize_symbol("symbol").alias("symbol")).distinct()


def missing_symbols(universe: DataFrame, landed: DataFrame) -> DataFrame:
    """Requested tickers with no landed row anywhere, per request."""
    return universe.join(quoted_symbols(landed), "symbol", "left_anti").select("request_id", "symbol")


def all_missing_requests(universe: DataFrame, missing: DataFrame) -> DataFrame:
    """Requests every one of whose tickers is missing; each is an error."""
    requested = universe.groupBy("request_id").agg(F.count(F.lit(1)).alias("requested"))
    lost = missing.groupBy("request_id").agg(F.count(F.lit(1)).alias("missing"))
    return (requested.join(lost, "request_id")
            .filter(F.col("missing") == F.col("requested")).select("request_id"))


def report_rows(store: TableStore, table: str, df: DataFrame, what: str) -> int:
    """Write every row of ``df`` to the report ``table``, log how many there are and return that."""
    store.replace(table, df)
    if n := store.row_count(table):
        log.warning("%s: %d row(s), listed in table %s", what, n, table)
    return n


def flatten_quotes(wide: DataFrame) -> DataFrame:
    """Multi-ticker frames (one FIELD_TICKER column each) to long daily bars.

    Tickers are read from the column names, so any set of tickers works.
    NaN becomes NULL, ``adj_close`` is dropped and a ticker with no number on
    a date gives no row. This is a narrow ``inline`` of one struct per
    ticker: no shuffle.
    """
    tickers = []
    for name in wide.columns:
        if name.startswith("close_"):
            tickers.append(name[len("close_"):])
    structs = [
        F.struct(F.lit(t.upper()).alias("symbol"),
                 *[nan_to_null(f"{field}_{t}").alias(field) for field in VALUE_FIELDS])
        for t in tickers
    ]
    long = wide.select("download_id", F.to_date("date").alias("date"),
                       F.inline(F.array(*structs)))
    present = None
    for field in VALUE_FIELDS:
        cond = F.col(field).isNotNull()
        present = cond if present is None else present | cond
    return long.filter(present).select(
        "download_id", "symbol", "date", "open", "high", "low", "close", "volume")


def first_download(flat: DataFrame) -> DataFrame:
    """One bar per (symbol, date) from the smallest download id; volume made whole."""
    best = F.min(F.struct("download_id", *VALUE_FIELDS))
    return (flat.groupBy("symbol", "date").agg(best.alias("w"))
            .select("symbol", "date", "w.open", "w.close", "w.low", "w.high",
                    F.round("w.volume", 0).cast("bigint").alias("volume")))


def ingest_batch(landed: DataFrame, requests: DataFrame,
                 lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Cleaned ingest batch: requested tickers only, one first-landed bar per key, capped.

    The universe filter runs before the dedup (it is per symbol, so the
    result is the same) to shuffle fewer rows.
    """
    universe = universe_filter(requests).select("symbol").distinct()
    parsed = coerce_types(landed).filter(F.col("date").isNotNull())
    kept = parsed.join(universe, "symbol", "left_semi")
    return lookback_bars(in_series(dedup_keep_first(kept).select(*BAR_COLUMNS), landed.count()), lookback)


def full_refresh(parsed: DataFrame) -> DataFrame:
    """Raw bars from staged rows: exactly one first-landed row per (symbol, date)."""
    return dedup_keep_first(parsed).select(*BAR_COLUMNS)


def typed_or_rejected(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed bars with their file of all rows with a real date, and the landed rows without one."""
    date = parse_date_text("date")
    return coerce_types(landed.filter(date.isNotNull()), keep=("file_name",)), landed.filter(date.isNull())


def file_accounts(landed: DataFrame, rejected: DataFrame, kept: DataFrame) -> DataFrame:
    """What became of each landed file's rows: rejected, kept as a bar, or superseded by another row."""
    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("file_name").agg(F.count("*").alias(name))

    def of_file(counts: DataFrame) -> F.Column:
        return F.col("read.file_name").eqNullSafe(counts["file_name"])

    refused, bars = count(rejected, "rows_rejected"), count(kept, "rows_kept")
    found = (count(landed, "rows_read").alias("read").join(refused, of_file(refused), "left").join(bars, of_file(bars), "left")
             .select("read.file_name", "rows_read", F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
                     F.coalesce("rows_kept", F.lit(0)).alias("rows_kept")))
    return found.withColumn("rows_superseded", F.expr("rows_read - rows_rejected - rows_kept"))


def quote_quarantine(landed: DataFrame) -> DataFrame:
    """Every landed row the ingest drops, repairs or nulls, once per broken rule.

    ``landed`` must carry ``source_file`` and ``source_row`` (see
    ``read_landed_quotes(with_row_id=True)``). Per-row rules are a narrow
    ``explode`` of one candidate per rule, NULL when the row passes it. A dated row is 'superseded' when it is not the row kept by
    :func:`dedup_keep_first`; that is an anti-join on the unique row identity,
    so even a key with millions of copies never lands in one task.
    """
    # Parse once in a projection (shared subexpressions), then test each rule.
    checked = landed.select(
        "batch_id", "file_name", "symbol", "date",
        parse_date_text("date").alias("_date"), normalize_symbol("symbol").alias("_symbol"),
        *[F.col(c).alias(f"_raw_{c}") for c in VALUE_FIELDS],
        *[parse_number(c).alias(f"_num_{c}") for c in VALUE_FIELDS])
    none = F.lit(None).cast("string")
    rules = [
        F.when(F.col("date").isNull(), F.struct(F.lit("null_date").alias("rule"), none.alias("column"))),
        F.when(F.col("date").isNotNull() & F.col("_date").isNull(),
               F.struct(F.lit("bad_date").alias("rule"), none.alias("column"))),
        F.when(F.col("symbol") != F.col("_symbol"),
               F.struct(F.lit("symbol_format").alias("rule"), none.alias("column"))),
    ]
    for field in VALUE_FIELDS:
        raw, num = F.col(f"_raw_{field}"), F.col(f"_num_{field}")
        rules.append(F.when(raw.isNotNull() & num.isNull(),
                            F.struct(F.lit("bad_number").alias("rule"), F.lit(field).alias("column"))))
        rules.append(F.when(raw.isNull(),
                            F.struct(F.lit("null_value").alias("rule"), F.lit(field).alias("column"))))
    per_row = (checked.select("batch_id", "file_name", "symbol", "date", F.explode(F.array(*rules)).alias("r"))
               .filter(F.col("r").isNotNull())
               .select("batch_id", "file_name", "symbol", "date", "r.rule", "r.column"))

    date = parse_date_text("date")
    ident = ("file_name", "raw_symbol", "raw_date", "source_file", "source_row")
    parsed = landed.select(
        "batch_id", "landed_at", normalize_symbol("symbol").alias("symbol"), date.alias("date"),
        *[parse_number(c).alias(c) for c in PRICE_FIELDS], parse_volume("volume").alias("volume"),
        F.col("file_name"), F.col("symbol").alias("raw_symbol"), F.col("date").alias("raw_date"),
        "source_file", "source_row")
    winners = dedup_keep_first(parsed, keep=ident).select("source_file", "source_row")
    superseded = (parsed.filter(F.col("date").isNotNull())
                  .join(winners, ["source_file", "source_row"], "left_anti")
                  .select("batch_id", "file_name", F.col("raw_symbol").alias("symbol"),
                          F.col("raw_date").alias("date"), F.lit("superseded").alias("rule"),
                          F.lit(None).cast("string").alias("column")))
    return per_row.unionByName(superseded)
