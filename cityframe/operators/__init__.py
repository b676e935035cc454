"""Reusable table operators built from Spark's own expressions."""
