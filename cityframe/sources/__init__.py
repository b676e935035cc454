"""Readers and writers: Parquet tables, CSV by name or position, text lines, GeoJSON."""
