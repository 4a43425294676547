import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from cabinvoice.sentiment.classifier import Classifier
from cabinvoice.session import build_session
from cabinvoice.sources.dataset import Dataset
from tests import odd_tables
from tests.support import TIGHT_LIMITS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, {key: value}))


@pytest.fixture
def tight_limits(spark):
    with configured(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def classifier(spark, odd_data) -> Classifier:
    """Return a classifier built from the small dictionary in `odd_tables`."""
    return Classifier.of(Dataset(spark, odd_data))
