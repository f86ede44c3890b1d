import os
from functools import partial
from pathlib import Path

import pytest

from panelmill.runtime.frames import local_frame
from panelmill.runtime.session import build_session
from tests.made_up import land_all_tables
from tests.support import LARGE_DATA_SETTINGS, settings

# Cluster nodes often use an ASCII locale, so results must not depend on the default encoding.
JVM_OPTIONS = (
    "-Dfile.encoding=US-ASCII -XX:+UseParallelGC -Xms2g -XX:+ExitOnOutOfMemoryError"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("panelmill-tests", spark_conf)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of sample tables at each scale, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_dir(spark, tmp_path_factory) -> Path:
    """Write small synthetic landing tables that cover edge cases. Tests must treat them as read-only."""
    return land_all_tables(tmp_path_factory.mktemp("landed"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_huge"])
def any_scale(request, spark):
    """Run a test on both the small-table and the large-table code paths."""
    with settings(spark, request.param):
        yield
