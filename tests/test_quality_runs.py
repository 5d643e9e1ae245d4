"""Tests for the output of quality runs and its ordering."""

import json
import re
from dataclasses import replace
from datetime import date

import pytest

from tablegate import rules, shop
from tablegate.cli import find_jobs, main
from tablegate.operators.scoring import CriticalFailures
from tablegate.plans.history.store import (
    history_failed_checks,
    history_pass_rate_by_run,
)
from tablegate.sources.tables import read_table


@pytest.mark.parametrize("name", shop.BUILT_IN_SUITES)
def test_built_in_suite_matches_rule_table_and_missing_table_raises(
    spark, medium_shop, tmp_path, name
):
    def load_normalized_rules(source_dir, built_in):
        return [
            replace(rule, rule_id=None, not_after=None)
            for rule in shop.suite(spark, source_dir, name, built_in)
        ]

    assert load_normalized_rules(medium_shop, built_in=False) == load_normalized_rules(
        str(tmp_path), built_in=True
    )
    with pytest.raises(FileNotFoundError):
        shop.suite(spark, str(tmp_path), name)


def test_history_reports_are_sorted(spark, as_if_large, awkward_shop):
    failures = [
        (row.severity, row.dataset, row.rule)
        for row in history_failed_checks(spark, awkward_shop).collect()
    ]
    assert failures == sorted(failures)
    runs = [row[:2] for row in history_pass_rate_by_run(spark, awkward_shop).collect()]
    assert runs == sorted(sorted(runs), key=lambda run: run[0], reverse=True)


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())
