"""Tests for the text operators. All texts, names and chat turns are synthetic."""
