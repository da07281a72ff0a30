import os

import pytest

from segmentry.operators import cells
from segmentry.session import build_session
from tests.shops import extreme_shop, odd_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_shop().write(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    return extreme_shop().write(tmp_path_factory.mktemp("extreme_shop"))


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate inputs too large for either."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
