"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from dataloom.session import build_session

    session = build_session("local[*]", app="dataloom-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_odd(data_root) -> str:
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


@pytest.fixture
def jvm_calls(spark, monkeypatch):
    """The calls that Python makes into the JVM, as a list that grows."""
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda command, *args, **kw: calls.append(command[:1]) or send(command, *args, **kw))
    return calls
