"""Monitor data feeds for freshness, lateness, volume and drift."""
