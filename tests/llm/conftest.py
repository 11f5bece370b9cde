import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Use few partitions to keep the many small jobs fast, and disable auto broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
