"""Replenishment, consumption and valuation reports on top of the warehouse models."""
