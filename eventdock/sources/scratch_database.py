"""A per-run scratch database table for jobs with no configured table."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from eventdock.session import is_local_mode
from eventdock.sources.database import DatabaseSettings, DatabaseTable
from eventdock.sources.folder import Folder

URL_SETTING = "spark.eventdock.jdbc.url"

# Derby reads these when a database boots. A single-use database does not need crash durability.
_BOOT_PROPERTIES = {
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "4000",
}

# Derby reports a successful shutdown as an exception with this SQLState.
_SHUTDOWN_SQL_STATE = "08006"


@contextmanager
def scratch_table(spark: SparkSession, path: str) -> Iterator[DatabaseTable]:
    """Yield a handle to a uniquely named table in the database at ``spark.eventdock.jdbc.url``.

    Without that setting, use an embedded Derby database in ``path`` until the context exits. It
    needs no server but is visible only to this process, so Spark must run in local mode.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield DatabaseTable(
            spark, DatabaseSettings(url, table=f"events_{uuid.uuid4().hex}")
        )
        return

    folder = Folder(spark, path)
    parsed_uri = urlsplit(folder.uri())
    if not is_local_mode(spark) or parsed_uri.scheme != "file":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    folder.create()
    url = _start_derby(spark, unquote(parsed_uri.path))
    try:
        yield DatabaseTable(spark, DatabaseSettings(url))
    finally:
        _stop_derby(spark, url)


def _start_derby(spark: SparkSession, db_dir: str) -> str:
    url = f"jdbc:derby:{db_dir}/events"
    system = spark._jvm.java.lang.System
    properties = {**_BOOT_PROPERTIES, "derby.stream.error.file": f"{db_dir}/derby.log"}
    missing_keys = [key for key in properties if system.getProperty(key) is None]
    try:
        for key in missing_keys:
            system.setProperty(key, properties[key])
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    finally:
        for key in missing_keys:
            system.clearProperty(key)
    return url


def _stop_derby(spark: SparkSession, url: str) -> None:
    try:
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() != _SHUTDOWN_SQL_STATE:
            raise
