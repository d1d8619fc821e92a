import itertools
import os
from pathlib import Path

import pytest

from afterbill.operators import sequences
from afterbill.session import build_session
from afterbill.storage import tables
from afterbill.storage.files import Folder
from tests.builders import generate_edge_case_rows, write_tables
from tests.cases import ScenarioBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session in a non-UTC time zone to verify that results are time zone independent."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def case(spark, tmp_path) -> ScenarioBuilder:
    return ScenarioBuilder(spark, tmp_path)


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the hot-key and compaction code paths."""
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that injects a one-time failure: the nth version from now is written but never published."""

    def inject_failure(fail_on_call: int = 1) -> None:
        original_create_text = Folder.create_text
        call_counter = itertools.count(1)

        def create_text_or_fail(folder, name, text):
            if next(call_counter) == fail_on_call:
                raise InterruptedError("stopped for the test")
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
