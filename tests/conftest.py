import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from aquaspark.session import RECOMMENDED_CONF, use_scratch_checkpoint_dir


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]").appName("aquaspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    use_scratch_checkpoint_dir(session, tempfile.mkdtemp(prefix="aquaspark-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
