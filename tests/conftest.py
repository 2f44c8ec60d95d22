import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from kneelab.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[8]", app="kneelab-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        ck = str(tmp_path_factory.mktemp("checkpoints"))
        s.conf.set("spark.checkpoint.dir", ck)
        s.sparkContext.setCheckpointDir(ck)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-row copy of the tables")
    return str(path)
