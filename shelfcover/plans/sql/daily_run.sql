-- The mart over a bronze into which the day's landing folder was merged.
-- uses: raw_after_landing as raw_rows
-- uses: bronze_incremental_merge as bronze_full_build
-- uses: inventory_summary
SELECT * FROM inventory_summary
