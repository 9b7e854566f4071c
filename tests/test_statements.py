"""Tests that each job's output matches its reference SQL query."""

import pytest

from swipelake.plans.catalog import list_jobs, find_job
from swipelake.plans.statements import sql_for
from tests.compare import assert_same_table, connect
from tests.samples import MEDIUM_INPUT_CONF, configured

parametrize_sql_jobs = pytest.mark.parametrize(
    "job", [job for job in list_jobs() if sql_for(job)]
)


def assert_job_matches_sql(job, spark, data_dir: str) -> None:
    with connect(data_dir) as connection:
        assert_same_table(job(spark, data_dir), connection.sql(sql_for(job)))


@parametrize_sql_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_job_matches_sql(job, spark, sample_dir)


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_large_input_config(
    spark, awkward_dir, as_if_large, job
):
    assert_job_matches_sql(job, spark, awkward_dir)


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_job_matches_sql(job, spark, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_replay_silver",
        "silver_upsert_latest",
        "card_velocity",
        "amount_outliers",
    ],
)
def test_matches_sql_on_edge_cases_when_only_duplicate_keys_are_shuffled(
    spark, awkward_dir, name
):
    with configured(spark, MEDIUM_INPUT_CONF):
        assert_job_matches_sql(find_job(name), spark, awkward_dir)
