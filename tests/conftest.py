import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.support import NEW_SALT, NULL_LABEL, ROLE, SALT, data_root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("veiled-orders-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.config("spark.ui.showConsoleProgress", "false").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Job parameters for the tests; a fixed test salt, never a production one.
    session.conf.set("spark.veiled_orders.secret_salt", SALT)
    session.conf.set("spark.veiled_orders.secret_new_salt", NEW_SALT)
    session.conf.set("spark.veiled_orders.role", ROLE)
    session.conf.set("spark.veiled_orders.null_label", NULL_LABEL)
    sc = session.sparkContext
    if sc.getCheckpointDir() is None and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="veiled-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture(scope="session")
def sf001(root):
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(root):
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def odd(root):
    return os.path.join(root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="veiled-test-")
