"""Spark runtime utilities: sessions, DataFrame helpers, size estimation, file system access and scratch storage."""
