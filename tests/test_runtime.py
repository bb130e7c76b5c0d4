"""Tests for shared storage, session configuration and concurrent actions."""

from __future__ import annotations

import time
from unittest.mock import Mock

import pytest

from trovemark.runtime import (
    default_settings,
    materialise,
    output_folder,
    run_concurrently,
    shared_folder,
)
from trovemark.sources.broker import Broker
from trovemark.sources.services import ServiceClient


def test_intermediate_results_are_checkpointed_to_shared_storage(spark, sample):
    checkpointed_rdd = (
        materialise(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert shared_folder(spark) in checkpointed_rdd.getCheckpointFile().get()
    assert output_folder(spark, sample, None).startswith(shared_folder(spark))


def test_cluster_never_falls_back_to_local_directory():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert shared_folder(cluster_session) == "hdfs:///scratch"


def test_output_dir_must_differ_from_input_dir(spark, sample):
    with pytest.raises(ValueError, match="must differ"):
        output_folder(spark, sample, f"file:{sample}/")


def test_default_settings_keep_existing_values_and_are_unset_on_exit(spark):
    key = "spark.trovemark.example"
    with default_settings(spark, {key: "first"}), default_settings(
        spark, {key: "second"}
    ):
        assert spark.conf.get(key) == "first"
    assert spark.conf.get(key, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_service_client_and_broker_are_configured_from_session(spark):
    # The addresses and credentials are dummy values.
    settings = {
        "priceUrl": "p",
        "rateTodayUrl": "t",
        "rateLastUrl": "l",
        "connections": "2",
    }
    settings |= {"broker.servers": "s", "broker.user": "u", "broker.password": "w"}
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(f"spark.trovemark.{key}", value)
    assert ServiceClient.from_session(session) == ServiceClient(
        "p", "t", "l", connections=2
    )
    assert Broker.from_session(session) == Broker("s", "u", "w")
