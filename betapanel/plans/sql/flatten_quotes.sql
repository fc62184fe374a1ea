-- One row per download, date and ticker with at least one number; NaN becomes NULL.
SELECT * FROM (
SELECT download_id, 'SPY' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_spy) OR isinf(open_spy) THEN open_spy END AS open, CASE WHEN isfinite(high_spy) OR isinf(high_spy) THEN high_spy END AS high, CASE WHEN isfinite(low_spy) OR isinf(low_spy) THEN low_spy END AS low, CASE WHEN isfinite(close_spy) OR isinf(close_spy) THEN close_spy END AS close, CASE WHEN isfinite(volume_spy) OR isinf(volume_spy) THEN volume_spy END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLK' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xlk) OR isinf(open_xlk) THEN open_xlk END AS open, CASE WHEN isfinite(high_xlk) OR isinf(high_xlk) THEN high_xlk END AS high, CASE WHEN isfinite(low_xlk) OR isinf(low_xlk) THEN low_xlk END AS low, CASE WHEN isfinite(close_xlk) OR isinf(close_xlk) THEN close_xlk END AS close, CASE WHEN isfinite(volume_xlk) OR isinf(volume_xlk) THEN volume_xlk END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLF' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xlf) OR isinf(open_xlf) THEN open_xlf END AS open, CASE WHEN isfinite(high_xlf) OR isinf(high_xlf) THEN high_xlf END AS high, CASE WHEN isfinite(low_xlf) OR isinf(low_xlf) THEN low_xlf END AS low, CASE WHEN isfinite(close_xlf) OR isinf(close_xlf) THEN close_xlf END AS close, CASE WHEN isfinite(volume_xlf) OR isinf(volume_xlf) THEN volume_xlf END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLY' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xly) OR isinf(open_xly) THEN open_xly END AS open, CASE WHEN isfinite(high_xly) OR isinf(high_xly) THEN high_xly END AS high, CASE WHEN isfinite(low_xly) OR isinf(low_xly) THEN low_xly END AS low, CASE WHEN isfinite(close_xly) OR isinf(close_xly) THEN close_xly END AS close, CASE WHEN isfinite(volume_xly) OR isinf(volume_xly) THEN volume_xly END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLI' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xli) OR isinf(open_xli) THEN open_xli END AS open, CASE WHEN isfinite(high_xli) OR isinf(high_xli) THEN high_xli END AS high, CASE WHEN isfinite(low_xli) OR isinf(low_xli) THEN low_xli END AS low, CASE WHEN isfinite(close_xli) OR isinf(close_xli) THEN close_xli END AS close, CASE WHEN isfinite(volume_xli) OR isinf(volume_xli) THEN volume_xli END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLE' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xle) OR isinf(open_xle) THEN open_xle END AS open, CASE WHEN isfinite(high_xle) OR isinf(high_xle) THEN high_xle END AS high, CASE WHEN isfinite(low_xle) OR isinf(low_xle) THEN low_xle END AS low, CASE WHEN isfinite(close_xle) OR isinf(close_xle) THEN close_xle END AS close, CASE WHEN isfinite(volume_xle) OR isinf(volume_xle) THEN volume_xle END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLB' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xlb) OR isinf(open_xlb) THEN open_xlb END AS open, CASE WHEN isfinite(high_xlb) OR isinf(high_xlb) THEN high_xlb END AS high, CASE WHEN isfinite(low_xlb) OR isinf(low_xlb) THEN low_xlb END AS low, CASE WHEN isfinite(close_xlb) OR isinf(close_xlb) THEN close_xlb END AS close, CASE WHEN isfinite(volume_xlb) OR isinf(volume_xlb) THEN volume_xlb END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLV' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xlv) OR isinf(open_xlv) THEN open_xlv END AS open, CASE WHEN isfinite(high_xlv) OR isinf(high_xlv) THEN high_xlv END AS high, CASE WHEN isfinite(low_xlv) OR isinf(low_xlv) THEN low_xlv END AS low, CASE WHEN isfinite(close_xlv) OR isinf(close_xlv) THEN close_xlv END AS close, CASE WHEN isfinite(volume_xlv) OR isinf(volume_xlv) THEN volume_xlv END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLU' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xlu) OR isinf(open_xlu) THEN open_xlu END AS open, CASE WHEN isfinite(high_xlu) OR isinf(high_xlu) THEN high_xlu END AS high, CASE WHEN isfinite(low_xlu) OR isinf(low_xlu) THEN low_xlu END AS low, CASE WHEN isfinite(close_xlu) OR isinf(close_xlu) THEN close_xlu END AS close, CASE WHEN isfinite(volume_xlu) OR isinf(volume_xlu) THEN volume_xlu END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLC' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xlc) OR isinf(open_xlc) THEN open_xlc END AS open, CASE WHEN isfinite(high_xlc) OR isinf(high_xlc) THEN high_xlc END AS high, CASE WHEN isfinite(low_xlc) OR isinf(low_xlc) THEN low_xlc END AS low, CASE WHEN isfinite(close_xlc) OR isinf(close_xlc) THEN close_xlc END AS close, CASE WHEN isfinite(volume_xlc) OR isinf(volume_xlc) THEN volume_xlc END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLP' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xlp) OR isinf(open_xlp) THEN open_xlp END AS open, CASE WHEN isfinite(high_xlp) OR isinf(high_xlp) THEN high_xlp END AS high, CASE WHEN isfinite(low_xlp) OR isinf(low_xlp) THEN low_xlp END AS low, CASE WHEN isfinite(close_xlp) OR isinf(close_xlp) THEN close_xlp END AS close, CASE WHEN isfinite(volume_xlp) OR isinf(volume_xlp) THEN volume_xlp END AS volume FROM wide_downloads
UNION ALL
SELECT download_id, 'XLRE' AS symbol, CAST(date AS DATE) AS date, CASE WHEN isfinite(open_xlre) OR isinf(open_xlre) THEN open_xlre END AS open, CASE WHEN isfinite(high_xlre) OR isinf(high_xlre) THEN high_xlre END AS high, CASE WHEN isfinite(low_xlre) OR isinf(low_xlre) THEN low_xlre END AS low, CASE WHEN isfinite(close_xlre) OR isinf(close_xlre) THEN close_xlre END AS close, CASE WHEN isfinite(volume_xlre) OR isinf(volume_xlre) THEN volume_xlre END AS volume FROM wide_downloads
) WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR volume IS NOT NULL
