import pytest

from fleetlake.session import session_settings


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing to mimic plans for a large corpus."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
