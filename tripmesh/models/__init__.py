"""Demand models fitted to zone-level tables aggregated from trip legs with Spark."""
