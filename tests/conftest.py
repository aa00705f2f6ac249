import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagtide import StopList, build_session
from tagtide.operators.lookup import BROADCAST_BYTES_CONF
from tests import captures, samples


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help="check every plan on these tables: 'awkward' (the default), 'empty', 'textless', "
        "or the name of a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "chosen_tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables") or ["awkward"]
        metafunc.parametrize(
            "chosen_tables", dataset_names, indirect=True, scope="session"
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def week(data_dir: Path) -> str:
    """Return the path to a realistic one-week dataset of about 9,000 posts."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return captures.write(
        tmp_path_factory.mktemp("awkward"), captures.make_edge_case_capture()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return captures.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def textless(tmp_path_factory: pytest.TempPathFactory) -> str:
    return captures.write(
        tmp_path_factory.mktemp("textless"), captures.make_textless_capture()
    )


@pytest.fixture(scope="session")
def chosen_tables(request: pytest.FixtureRequest) -> str:
    if request.param in ("awkward", "empty", "textless"):
        return request.getfixturevalue(request.param)
    return str(request.getfixturevalue("data_dir") / request.param)


@pytest.fixture(scope="session")
def stop(spark: SparkSession) -> StopList:
    return StopList.of(spark, samples.STOP_WORDS)


@pytest.fixture
def tight_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast threshold so that only the smallest lookup tables are broadcast."""
    settings = {
        BROADCAST_BYTES_CONF: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with samples.configured(spark, settings):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    with samples.configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
