from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from labmart.session import build_session
from labmart.sources import Tables
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("session")
    java_options = [
        f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        "-Djdk.lang.Process.launchMechanism=VFORK",
        "-XX:ReservedCodeCacheSize=512m",
    ]
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.driver.extraJavaOptions": " ".join(java_options),
        # Writing each local file spawns a process, so disable checksum files and _SUCCESS markers.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Dummy secret for tests only.
        "spark.labmart.pseudonym.secret": "not a real secret",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with many nulls, ties, duplicates and orphaned rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def folder_of(tmp_path) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new directory."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", **rows)


@pytest.fixture
def tables_of(spark, folder_of) -> Callable[..., Tables]:
    return lambda **rows: Tables.in_folder(spark, folder_of(**rows))
