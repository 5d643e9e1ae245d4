"""Data integrity issues to fix upstream: broken foreign keys, unreconciled payments and duplicates."""
