from __future__ import annotations

import pytest

from ledgerloom.llm.frames import BROADCAST_SETTING


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join uses the strategy for two large inputs."""
    spark_conf = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
