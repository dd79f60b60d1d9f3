"""Jobs that change stored tables: the extract, the warehouse build and the daily run."""
