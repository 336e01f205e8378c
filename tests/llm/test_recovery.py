"""Test that results are unchanged when Python workers crash and tasks are retried."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tallyguard.llm import queries


def kill_every_task_twice(monkeypatch):
    """Kill each task's worker after the first output batch on attempt 0 and the last on attempt 1."""
    original_map_in_arrow = DataFrame.mapInArrow

    def crashing_map_in_arrow(df, task, schema):
        def crashing_task(batches):
            attempt = TaskContext.get().attemptNumber()
            for batch in task(batches):
                yield batch
                if attempt == 0:
                    os._exit(1)
            if attempt < 2:
                os._exit(1)

        return original_map_in_arrow(df, crashing_task, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", crashing_map_in_arrow)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_token_ids,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
    ],
)
def test_task_retries_do_not_change_results(spark, corpus_dir, monkeypatch, query):
    expected = sorted(query(spark, corpus_dir).collect())
    kill_every_task_twice(monkeypatch)
    assert sorted(query(spark, corpus_dir).collect()) == expected
