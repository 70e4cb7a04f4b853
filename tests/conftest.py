import os

import pytest

from eventdock.session import build_session, overridden
from tests import awkward
from tests.rows import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, to catch time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    jvm_startup_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{jvm_startup_options} -Dderby.system.home={temp_dir}",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def no_query_left_running(request):
    yield
    if "spark" in request.fixturenames:
        active_queries = request.getfixturevalue("spark").streams.active
        for query in active_queries:
            query.stop()
        assert not active_queries


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so that small data uses all shuffle partitions, like large data."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), **awkward.make_datasets())


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("crowded"), **awkward.make_skewed_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
