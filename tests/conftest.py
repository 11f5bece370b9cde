import os
from pathlib import Path

import pytest

from tests.support import multi_partition_session
from tillroll.session import build_session

_CHECKPOINTING_PACKAGE = "org.apache.spark.sql.execution.streaming.checkpointing"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillroll tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The default manager spawns a subprocess for every rename on the local filesystem.
            "spark.sql.streaming.checkpointFileManagerClass": (
                f"{_CHECKPOINTING_PACKAGE}.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    return multi_partition_session(spark)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])
