import os
from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tallymill.runtime.session import build_session

    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "60",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of sample extracts at three scale factors, or skip the test if TEST_DATA_DIR is unset."""
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture
def company(tmp_path):
    from tests.company import CompanyBuilder

    return CompanyBuilder(tmp_path / "extracts")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
