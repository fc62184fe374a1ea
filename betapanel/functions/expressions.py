"""Scalar column expressions.

Every helper returns a ``pyspark.sql.Column`` built from Spark's own functions,
so it stays inside whole-stage code generation. None of them depends on the
session's ANSI setting: divisions go through ``try_divide`` and parsing through
``try_cast`` / ``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The benchmark index every instrument is measured against, and its display label.
BENCHMARK = "SPY"
BENCHMARK_LABEL = "S&P 500 Benchmark"

# Risk/reward labels, in the order the classifier tests them.
LABEL_BENCHMARK = "Benchmark"
LABEL_SAFETY = "Safety (Buy)"
LABEL_MOMENTUM = "Momentum (Ride)"
LABEL_TOXIC = "Toxic (Sell)"
LABEL_STAGNANT = "Stagnant (Avoid)"
INVESTMENT_TYPES = (LABEL_SAFETY, LABEL_MOMENTUM, LABEL_TOXIC, LABEL_STAGNANT, LABEL_BENCHMARK)

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c: Column | str) -> Column:
    """Ticker as typed by a person or a downloader: spaces trimmed, upper case.

    ``trim`` removes spaces only, so a tab inside a ticker stays visible.
    """
    return F.upper(F.trim(_col(c)))


def parse_date_text(c: Column | str) -> Column:
    """First ten characters read as an ISO date (``yyyy-MM-dd``); NULL when unreadable.

    The cast alone would also read partial dates such as ``2024-01``.
    """
    text = F.substring(_col(c), 1, 10)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def parse_date_strict(c: Column | str) -> Column:
    """Like :func:`parse_date_text`, but text that is present and unreadable raises."""
    text = _col(c)
    parsed = parse_date_text(text)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable quote date: "), text))
                  ).otherwise(parsed)


def parse_number(c: Column | str) -> Column:
    """Decimal text as a finite double; NULL for 'n/a', 'NaN', infinities, empty or NULL."""
    text = _col(c)
    x = text.try_cast("double")  # also reads type suffixes and hexadecimal numbers
    decimal = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(decimal & ~F.isnan(x) & (F.abs(x) < F.lit(_INF)), x)


def parse_volume(c: Column | str) -> Column:
    """Share count text rounded to a whole number, halves away from zero; NULL if out of range."""
    shares = F.round(parse_number(c), 0)
    return F.when(F.abs(shares) < F.lit(2.0 ** 63), shares.try_cast("bigint"))


def nan_to_null(c: Column | str) -> Column:
    """pandas-style missing values (NaN) become SQL NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def surrogate_key(symbol: Column | str, date: Column | str, sep: str = "|") -> Column:
    """Symbol and ISO date joined by ``sep``; NULL if either part is NULL."""
    return F.concat(_col(symbol), F.lit(sep), F.date_format(_col(date), "yyyy-MM-dd"))


def strip_quotes(c: Column | str) -> Column:
    """Remove every double-quote character, and nothing else."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def divide_or_null(a: Column | str, b: Column | str) -> Column:
    """``a / b``, NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(_col(a), _col(b))


def divide_or_zero(a: Column | str, b: Column | str) -> Column:
    """``a / b``, exactly 0 when ``b`` is 0; NULL when ``b`` is NULL."""
    b = _col(b)
    return F.when(b == 0, F.lit(0.0)).otherwise(F.try_divide(_col(a), b))


def sector_label(symbol: Column | str, name: Column | str, benchmark: str = BENCHMARK) -> Column:
    """Display label: the benchmark's label, else the sector name, else the ticker."""
    symbol = _col(symbol)
    return F.when(symbol == F.lit(benchmark), F.lit(BENCHMARK_LABEL)).otherwise(
        F.coalesce(_col(name), symbol))


def beta_default(symbol: Column | str, beta: Column | str, benchmark: str = BENCHMARK) -> Column:
    """1.0 for the benchmark, else the beta, else 0 (a missing beta counts as 0)."""
    return F.when(_col(symbol) == F.lit(benchmark), F.lit(1.0)).otherwise(
        F.coalesce(_col(beta), F.lit(0.0)))


def investment_type(symbol: Column | str, total_return: Column | str, beta: Column | str,
                    threshold: float = 1.0, benchmark: str = BENCHMARK) -> Column:
    """Five-way risk/reward label; the first matching rule wins.

    A NULL return matches none of the return tests and falls through to
    'Stagnant (Avoid)'.
    """
    r, b = _col(total_return), _col(beta)
    t = F.lit(float(threshold))
    return (F.when(_col(symbol) == F.lit(benchmark), F.lit(LABEL_BENCHMARK))
            .when((r > 0) & (b < t), F.lit(LABEL_SAFETY))
            .when((r > 0) & (b >= t), F.lit(LABEL_MOMENTUM))
            .when((r <= 0) & (b >= t), F.lit(LABEL_TOXIC))
            .otherwise(F.lit(LABEL_STAGNANT)))
