"""Readers and writers: Parquet tables, CSV deliveries, shapefiles and versioned outputs."""
