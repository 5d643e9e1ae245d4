"""Readers and writers for tables, configuration, run history and reports."""
