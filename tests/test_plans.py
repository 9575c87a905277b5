"""Physical plans: pushdown, pruning, a single panel shuffle, broadcasts, no Python."""

from __future__ import annotations

import re

import pytest

from erario import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_cutoff_and_columns_reach_the_scan(spark, folder):
    text = plan_of(jobs.annual_tax_shares(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(yr,2014\)", text)
    sheet_schema = re.search(r"ReadSchema: (struct<entity_id[^\n]*)", text).group(1)
    assert "obs" not in sheet_schema and "source_file" not in sheet_schema and "co_periodo" not in sheet_schema


def hash_exchanges(df) -> list[str]:
    """Hash-partitioned exchanges of the plan, the first one executed first."""
    text = plan_of(df)
    return [e for e in re.findall(r"Exchange (hashpartitioning\([^)]*\))", text)][::-1]


def test_versions_resolve_in_one_combined_shuffle(spark, folder):
    # The latest row per entity-month is found by one aggregation whose only
    # shuffle is on the entity-month, after repeats are combined map-side.
    for job in (jobs.clean_panel, jobs.state_monthly_revenue):
        hashed = hash_exchanges(job(spark, folder))
        assert re.match(r"hashpartitioning\(entity_id#\d+L?, period#\d+, \d+\)", hashed[0]), hashed
    assert len(hash_exchanges(jobs.clean_panel(spark, folder))) == 1


def test_entity_series_are_shuffled_once_more(spark, folder):
    # After the entity-month shuffle, a per-entity aggregate and the window
    # that follows it share a single shuffle on the entity.
    for job in (jobs.nominal_index, jobs.monthly_change, jobs.quarterly_change, jobs.annual_change, jobs.real_index):
        hashed = [h for h in hash_exchanges(job(spark, folder)) if "code#" not in h]
        assert len(hashed) == 2, (job.__name__, hashed)
        assert re.match(r"hashpartitioning\(entity_id#\d+L?, \d+\)", hashed[1]), (job.__name__, hashed)


def test_deflator_is_broadcast(spark, folder):
    text = plan_of(jobs.real_index(spark, folder))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


def test_no_python_in_analyses(spark, folder):
    for job in (jobs.clean_panel, jobs.real_index, jobs.ingest_workbooks, jobs.state_name_check):
        text = plan_of(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
