"""Model-based alternatives to manually configured thresholds, imputation values and rules."""
