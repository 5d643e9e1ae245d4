"""Check result history: storage, run scoring and trend analysis."""
