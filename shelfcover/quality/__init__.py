"""Data quality checks that fail a run, and audits that trace bad data to its source."""
