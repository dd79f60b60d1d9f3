"""Inventory analytics for store chains on Apache Spark.

Daily stock positions are fetched, landed, deduplicated and enriched to produce three metrics
per store, item and day: days of cover, suggested order quantity, and stock health.
"""
