-- A refreshed mart equals one built afresh from the merged bronze.
-- uses: bronze_incremental_merge as bronze_full_build
-- uses: inventory_summary
SELECT * FROM inventory_summary
