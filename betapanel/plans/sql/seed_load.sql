SELECT symbol, sector_name, approx_weight_pct FROM sector_metadata
