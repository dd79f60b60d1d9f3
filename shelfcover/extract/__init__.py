"""Flatten paginated API JSON into stock positions, with a quality gate for partial fetches."""
