"""Compare each exact job with its reference SQL, and run every job on empty tables."""

import pytest

from linernotes.jobs import JOBS
from tests.helpers import (
    assert_same_rows,
    expected_rows,
    settings,
    get_sql_path,
    write_catalogue,
)

parametrize_exact_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in JOBS.items()
        if get_sql_path(job).exists()
    ],
)

ALTERNATE_SPARK_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
}

# These jobs report on a fixed set of items, such as columns, so they return rows for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "validate_csv_load": 21,
    "profile_all_columns": 20,
    "profile_numeric_columns": 14,
    "exact_quartiles": 14,
    "feature_correlation_matrix": 105,
    "instrumental_vs_vocal_genres": 2,
    "run_all_reports": 9,
    "publish_reports": 39,
    "cleaning_impact_on_reports": 8,
    "breakthrough_sound_summary": 9,
    "genre_family_rollup": 1,
    "feature_drift": 14,
    "popularity_regression": 12,
    "stream_numeric_profile": 14,
}


@parametrize_exact_jobs
def test_job_matches_reference_sql(spark, catalogue, job):
    assert_same_rows(job(spark, catalogue).toArrow(), expected_rows(job, catalogue))


@parametrize_exact_jobs
def test_job_matches_reference_sql_with_alternate_spark_conf(
    spark, sparse, no_broadcast, job
):
    with settings(spark, ALTERNATE_SPARK_CONF):
        assert_same_rows(job(spark, sparse).toArrow(), expected_rows(job, sparse))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, tmp_path, name):
    rows = JOBS[name](spark, write_catalogue(tmp_path)).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
