"""Query results are unchanged when tasks fail after writing their files and are retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from holdback.llm import queries
from holdback.session import create_session
from tests.llm.support import data_dir, to_sorted_tuples

TASK_RETRY_CONF = {
    "spark.master": "local[2,2]",
    "spark.sql.shuffle.partitions": "2",
    "spark.log.level": "OFF",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="module")
def own_process():
    """Provide a subprocess, since the shared session never retries tasks and a process can have only one session."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        yield pool


def calm_and_troubled_results(query, deaths):
    spark = create_session("retries", TASK_RETRY_CONF)
    map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (deaths / str(TaskContext.get().taskAttemptId())).touch()
                raise OSError("lost on purpose")

        return map_in_arrow(df, fail_first_attempt, schema)

    baseline = to_sorted_tuples(query(spark, data_dir()).collect())
    with patch.object(DataFrame, "mapInArrow", map_in_arrow_with_failure):
        return baseline, to_sorted_tuples(query(spark, data_dir()).collect())


@pytest.mark.parametrize(
    "name",
    [
        "web_archive",
        "language_model_scores",
        "sequence_packing",
        "token_files",
        "secret_scan",
    ],
)
def test_task_retries_are_idempotent(own_process, tmp_path, name):
    baseline, retried = own_process.submit(
        calm_and_troubled_results, getattr(queries, name), tmp_path
    ).result()
    assert any(tmp_path.iterdir())
    assert baseline and retried == baseline
