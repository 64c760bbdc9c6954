"""Shared Spark session and test data fixtures."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward_data
from tickloom.plans import live
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test queries are tiny, so the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour UTC offset and a DST transition on 9 March expose any use of local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which holds two weeks of typical market data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward_data.generate_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    """Write a small market dataset with ties, edge cases and invalid values; return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write(data_dir, awkward_tables)
    return str(data_dir)


@pytest.fixture(scope="session")
def outcomes(spark, awkward_dir) -> dict[pytest.Function, Future]:
    """Return the shared mapping from each concurrently run test to its future."""
    # The session's first stream initialises Spark's Python callbacks, which must happen only once.
    live.stream_latest_quotes(spark, awkward_dir)
    return {}


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's ``side_by_side`` tests concurrently when pytest reaches the first one.

    Results are still reported per test. A single small query leaves most cores idle, so this is
    several times faster than running serially. Marked tests must not patch anything or use
    function-scoped fixtures other than ``tmp_path``.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    get_fixture = pyfuncitem._request.getfixturevalue

    def resolve_kwargs(test: pytest.Function) -> dict:
        params = dict(test.callspec.params) if hasattr(test, "callspec") else {}
        params["tmp_path"] = get_fixture("tmp_path_factory").mktemp("side")
        arg_names = inspect.signature(test.function).parameters
        return {
            name: params[name] if name in params else get_fixture(name)
            for name in arg_names
        }

    if pyfuncitem not in get_fixture("outcomes"):
        pending = {
            test: resolve_kwargs(test)
            for test in pyfuncitem.session.items
            if test.module is pyfuncitem.module
            and test.get_closest_marker("side_by_side")
        }
        with ThreadPoolExecutor(max_workers=6) as pool:
            get_fixture("outcomes").update(
                {t: pool.submit(t.function, **pending[t]) for t in pending}
            )
    get_fixture("outcomes")[pyfuncitem].result()
    return True
