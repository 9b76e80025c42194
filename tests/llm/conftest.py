import pytest

from millrace.session import configured


@pytest.fixture
def like_a_cluster(spark):
    """Force multi-partition shuffles and disable broadcast joins to simulate a large corpus."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
