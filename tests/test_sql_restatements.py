"""Each job with a DuckDB restatement returns exactly the same rows."""

import os

import pytest

import frames
from tidemark.plans import jobs
from tidemark.plans import sql as restated

NAMES = restated.available()


@pytest.fixture(scope="module")
def duck(data_dir):
    return frames.duck_connection(os.path.join(data_dir, "sf0.01"), frames.TABLES)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_restatement(spark, data_dir, duck, name):
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.01"))
    cols = df.columns
    got = frames.spark_rows(df, cols)
    want = frames.duck_rows(duck, restated.statement(name), cols)
    assert got == want, (sum((got - want).values()), sum((want - got).values()))
