"""Warehouse models from bronze to mart, implemented as DataFrame transformations."""
