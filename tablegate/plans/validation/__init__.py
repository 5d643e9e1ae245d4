"""Table validation: rule suites, quality scores, the publication gate and data contracts."""
