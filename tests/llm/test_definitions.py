"""Check corpus jobs that are fully expressible in SQL against their SQL definitions."""

import pytest

from landfall.definitions import get_definition
from landfall.llm.decontamination import benchmark_overlap
from landfall.llm.near_duplicates import near_duplicate_groups
from landfall.llm.repeated_passages import repeated_passage_counts
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "job", [benchmark_overlap, near_duplicate_groups, repeated_passage_counts]
)
def test_job_matches_sql_definition(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), get_definition(job.__name__), small_dir)
