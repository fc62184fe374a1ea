"""Column expressions shared by the operators."""

from betapanel.functions.expressions import (
    BENCHMARK,
    BENCHMARK_LABEL,
    INVESTMENT_TYPES,
    beta_default,
    divide_or_null,
    divide_or_zero,
    investment_type,
    nan_to_null,
    normalize_symbol,
    parse_date_strict,
    parse_date_text,
    parse_number,
    parse_volume,
    sector_label,
    strip_quotes,
    surrogate_key,
)
