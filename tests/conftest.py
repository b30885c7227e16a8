from __future__ import annotations

import re

import pytest
from pyspark.sql import SparkSession

from starcast.boosting.settings import COMPACT_SETTINGS
from starcast.jobs.prediction import PredictionJob
from starcast.plans.common import create_prediction_job
from starcast.session import build_session
from tests import samples
from tests.helpers import data_dir, session_conf, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny(spark, tmp_path_factory) -> str:
    """A small hand-written dataset with known feature values."""
    return write_tables(spark, tmp_path_factory.mktemp("tiny"), **samples.TINY_TABLES)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def skewed(spark, tmp_path_factory) -> str:
    """Dirty tables heavily skewed towards one user, one business, one city and one duplicated row."""
    return write_tables(
        spark, tmp_path_factory.mktemp("skewed"), **samples.skewed_tables()
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: salt hot keys and disable automatic broadcast joins.

    Fails the test if sampling for hot keys would recompute a join or an aggregation.
    """
    dataframe_cls = type(spark.range(0))

    def checked_sample(df, *args, original_sample=dataframe_cls.sample, **kwargs):
        assert not re.search(
            r"\b(Join|Aggregate) ", df._jdf.queryExecution().optimizedPlan().toString()
        )
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", checked_sample)
    with session_conf(
        spark,
        {"spark.starcast.hotKeyRows": 8, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield


@pytest.fixture(scope="session")
def trained(spark) -> PredictionJob:
    """A prediction job with a small model, trained on first use."""
    return create_prediction_job(spark, data_dir("sf0.01"), COMPACT_SETTINGS)
