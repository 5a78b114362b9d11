import pytest

from matweave import build_session
from matweave.plans import load


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "matweave-tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
