"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

from aforo.period import RUN_TIME
from aforo.plans.ingest.landing import sample_scan
from aforo.plans.ingest.staging import read_landed_capacity
from aforo.plans.model.facts import fact_capacity
from aforo.plans.reports.series import current_capacity
from aforo.plans.reports.supply import top_providers
from aforo.plans.reports.trends import capacity_changes
from aforo.schemas import FACTS
from tests.support import get_query_plan

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def count(node_name: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_current_capacity_uses_one_scan_and_one_shuffle(spark, sample_dir, as_if_large):
    plan = get_query_plan(current_capacity(spark, sample_dir))
    assert (count("Scan", plan), count("Exchange", plan), count("Window", plan)) == (
        1,
        1,
        0,
    )


def test_facts_are_numbered_from_materialized_join(spark, sample_dir, as_if_large):
    assert "nit_ips" not in get_query_plan(fact_capacity(spark, sample_dir))


def test_staged_pages_are_not_parsed_again(spark, sample_dir, as_if_large):
    assert "response_body" not in get_query_plan(
        read_landed_capacity(spark, sample_dir, RUN_TIME)
    )


def test_cutoff_dates_are_parsed_once(spark, sample_dir):
    assert get_query_plan(capacity_changes(spark, sample_dir)).count("find_in_set") == 1


def test_top_providers_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "10, Partial" in get_query_plan(top_providers(spark, sample_dir))


def test_sample_scan_pushes_down_filter(spark, sample_dir):
    assert "LessThanOrEqual(stg_ciips_id" in get_query_plan(
        sample_scan(spark, sample_dir)
    )
