"""Exact and sketch-based profiling of bronze tables."""
