import os

import pytest

from blotter.operators import ranking
from blotter.queries import inputs
from blotter.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Small test tables must still span several partitions, as large ones do.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def train_and_test(spark, small_tables):
    return inputs.load_train_test(spark, small_tables)


@pytest.fixture(scope="session")
def train(train_and_test):
    return train_and_test[0]


@pytest.fixture(scope="session")
def held_out(train_and_test):
    return train_and_test[1]


@pytest.fixture(params=[ranking.MAX_WINDOW_ROWS, 0], ids=["by_window", "by_slices"])
def both_ways_of_ranking(request, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", request.param)
