import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bondlake.settings import (
    BROADCAST_BYTES,
    HOT_KEY_PERCENT,
    HOT_KEY_ROWS,
    SESSION_DEFAULTS,
    overridden,
)
from bondlake.sources.source_tables import SourceStore, open_store
from tests.dirty_snapshot import write_dirty_snapshot
from tests.planted_market import write_synthetic_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a negative UTC offset, so time zone bugs show up as shifted dates."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        **SESSION_DEFAULTS,
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overridden(spark, {key: value}))


@pytest.fixture
def at_scale(configure: Callable[[str, object], None]) -> None:
    """Force large-scale code paths on small data: hot key handling and non-broadcast joins."""
    configure(HOT_KEY_ROWS.key, 6)
    configure(HOT_KEY_PERCENT.key, 0)
    configure(BROADCAST_BYTES.key, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def dirty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_dirty_snapshot(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(params=["sample", "dirty"])
def snapshot(
    request: pytest.FixtureRequest, data_root: Path, dirty_snapshot: Path
) -> Path:
    """Parametrize a test over the sample data and the dirty snapshot."""
    return data_root / "sf0.01" if request.param == "sample" else dirty_snapshot


@pytest.fixture(params=["sample", "planted"])
def market(request: pytest.FixtureRequest, data_root: Path, tmp_path: Path) -> Path:
    """Parametrize a test over the sample data and a synthetic market with a known structure."""
    return (
        data_root / "sf0.01"
        if request.param == "sample"
        else write_synthetic_market(tmp_path)
    )


@pytest.fixture
def database(spark: SparkSession) -> SourceStore:
    """Create a fresh in-memory database using the embedded Derby bundled with Spark."""
    url = f"jdbc:derby:memory:quotes{uuid.uuid4().hex};create=true"
    return open_store(spark, url, {"numPartitions": "3"})


@pytest.fixture(params=["folder", "database"])
def store(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path: Path
) -> SourceStore:
    """Parametrize a test over file-backed and database-backed source tables."""
    if request.param == "database":
        return request.getfixturevalue("database")
    return open_store(spark, str(tmp_path / "tables"))
