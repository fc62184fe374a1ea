-- uses: history_seam, forecast_after_seam
SELECT * FROM history_seam
UNION ALL
SELECT * FROM forecast_after_seam
