"""Tests common to all corpus jobs: the CLI, empty inputs and running without broadcast joins."""

import pytest

from linernotes.llm import jobs
from linernotes.llm.__main__ import JOBS, main
from linernotes.llm.tables import SCHEMAS
from tests.helpers import settings, collect_tuples


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_writes_no_rows_for_empty_inputs(spark, empty_tables, tmp_path, name):
    main([name, empty_tables, str(tmp_path / "rows")])
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 0


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {jobs.predict_languages.__name__})
)
def test_results_are_independent_of_session_config(spark, data_root, request, name):
    data_dir = str(data_root / "sf0.001")
    baseline = collect_tuples(JOBS[name](spark, data_dir))
    request.getfixturevalue("no_broadcast")
    overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        assert collect_tuples(JOBS[name](spark, data_dir)) == baseline != []
