"""Command line for the daily jobs.

    python -m betapanel ingest       --data DIR --warehouse DIR [--lookback 2200]
    python -m betapanel refresh      --data DIR --warehouse DIR [--as-of YYYY-MM-DD] [--log-violations]
    python -m betapanel daily        --data DIR --warehouse DIR --as-of YYYY-MM-DD [--log-violations]
    python -m betapanel upstream     --data DIR --warehouse DIR
    python -m betapanel forecast     --warehouse DIR --as-of YYYY-MM-DD
    python -m betapanel downstream   --warehouse DIR
    python -m betapanel quarantine   --data DIR --warehouse DIR
    python -m betapanel stream       --landing DIR --data DIR --warehouse DIR --checkpoint DIR [--continuous]

``--data`` holds the input tables, as Parquet or with ``--format csv`` as CSV
files with header lines. Jobs publish tables under ``--warehouse``. ``refresh``
rebuilds all marts at once, and ``daily`` also records the seed's history and
names every table in Spark's catalog; ``upstream``, ``forecast`` and ``downstream`` work on
the tables that earlier jobs published, without a new ingest. All five exit
non-zero when a data-quality check fails, after writing every table and the check results. The session must name
a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from betapanel.operators.quality import CheckFailed
from betapanel.plans import jobs
from betapanel.plans.daily import daily_run
from betapanel.plans.inputs import Inputs
from betapanel.sources.tables import TableStore, drop_stashes


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="betapanel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["ingest", "refresh", "daily", "upstream", "forecast", "downstream", "quarantine", "stream"])
    parser.add_argument("--data", help="folder of input tables")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the input tables")
    parser.add_argument("--warehouse", required=True, help="folder the jobs publish tables to")
    parser.add_argument("--lookback", type=int, default=2200)
    parser.add_argument("--as-of", default=None, help="training cut-off; default: day after the newest bar")
    parser.add_argument("--log-violations", action="store_true", help="log failed checks instead of failing")
    parser.add_argument("--landing", help="folder the quote files land in (stream)")
    parser.add_argument("--batch-size", type=int, default=16 << 30, help="bytes of landed files in a micro-batch (stream)")
    parser.add_argument("--checkpoint", help="stream progress folder (stream)")
    parser.add_argument("--continuous", action="store_true", help="keep the stream running")
    args = parser.parse_args(argv)
    if args.data is None and args.job not in ("forecast", "downstream"):
        parser.error(f"{args.job} needs --data")
    if args.job in ("forecast", "daily") and not args.as_of:
        parser.error(f"{args.job} needs --as-of")
    if args.job == "quarantine" and args.format != "parquet":
        parser.error("quarantine reads row positions, which only Parquet files have")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"betapanel-{args.job}").getOrCreate()
    inp = Inputs(spark, args.data or "", args.format)
    store = TableStore(spark, args.warehouse)
    on_violation = "log" if args.log_violations else "raise"
    try:
        if args.job == "ingest":
            jobs.ensure_tables(store)
            jobs.ingest_bars(store, inp.quotes(), inp.requests(), args.lookback)
        elif args.job == "refresh":
            counts = jobs.refresh_marts(store, inp.quotes(), inp.requests(), inp.seed(), args.as_of, on_violation)
            for row in counts.collect():
                logging.info("%s: %d row(s)", row["table_name"], row["row_count"])
        elif args.job == "daily":
            daily_run(store, inp.quotes(), inp.requests(), inp.seed(), args.as_of, on_violation)
        elif args.job == "upstream":
            jobs.refresh_upstream(store, store.read(jobs.RAW), inp.seed(), on_violation)
        elif args.job == "forecast":
            jobs.refresh_forecast(store, args.as_of, on_violation)
        elif args.job == "downstream":
            jobs.refresh_published_downstream(store, on_violation)
        elif args.job == "quarantine":
            jobs.quote_quarantine(store, inp.quotes(with_row_id=True))
        else:
            from betapanel.streaming.quote_stream import start_quote_stream
            if not (args.landing and args.checkpoint):
                parser.error("stream needs --landing and --checkpoint")
            query = start_quote_stream(spark, args.landing, inp.requests(), store, args.checkpoint,
                                       lookback=args.lookback, max_bytes_per_trigger=args.batch_size, available_now=not args.continuous)
            query.awaitTermination()
    except CheckFailed as failed:
        logging.error("%s", failed)
        return 2
    finally:
        drop_stashes(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
