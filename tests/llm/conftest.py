import pytest

from edgewise.plans.broadcast import BROADCAST_BYTES_SETTING
from edgewise.session import scoped_settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test with broadcast joins enabled, then disabled to simulate a large corpus."""
    no_broadcast = {
        BROADCAST_BYTES_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with scoped_settings(spark, no_broadcast if request.param == "shuffled" else {}):
        yield
