"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starloom.cli import get_jobs
from starloom.operators import skew
from starloom.session import build_session
from starloom.storage.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import CollectedResult, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session that retries failed tasks, in a time zone where DST skips midnight."""
    session = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="module")
def background():
    """Yield a thread pool and a dict mapping each test case to the future of its job."""
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_rows(spark, request, background, tmp_path):
    """Return a function that gets the result of the test's job `name` for an input location.

    One tiny job leaves most cores idle, so a test's first case submits the jobs for all its cases.
    """
    pool, futures = background

    def run_job(name, folder):
        job = get_jobs()[name]
        writes_output = "output" in inspect.signature(job).parameters
        return CollectedResult(
            job(
                spark,
                folder,
                **{"output": str(tmp_path / name)} if writes_output else {},
            )
        )

    def get_result(folder):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(
                    run_job, case.callspec.params["name"], folder
                )
        return futures[request.node].result()

    return get_result


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def salted_keys(configure, monkeypatch):
    """Lower the hot key threshold, disable broadcast joins and record which keys get salted."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "PART_ROWS", 4)
    keys, original_join = set(), skew.HotKeys.join

    def join_spy(hot_keys, *args):
        keys.update(hot_keys.key if hot_keys.parts else ())
        return original_join(hot_keys, *args)

    monkeypatch.setattr(skew.HotKeys, "join", join_spy)
    return keys


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that spies on a module's function, recording first-argument row counts."""

    def install_spy(module, name):
        row_counts = []
        original_function = getattr(module, name)

        def spy(df, *args):
            row_counts.append(df.count())
            return original_function(df, *args)

        monkeypatch.setattr(module, name, spy)
        return row_counts

    return install_spy


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd():
    """Return the rows of ten small tables full of edge cases."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(odd, tmp_path_factory):
    """Write the `odd` edge case tables and return their input location."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)
