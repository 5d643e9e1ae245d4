"""Fault injection drills that test the check suites and repairs on table copies with known defects."""
