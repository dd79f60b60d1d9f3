"""Data sources and storage: source tables, the API, and the landing and raw layers."""
