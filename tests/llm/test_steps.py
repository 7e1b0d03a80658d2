"""Test that storing an intermediate result restores the session configuration."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from sensorgrid.llm.steps import _FREE_SHUFFLE_FILES, _shuffle_cleanup, stored


def test_shuffle_cleanup_stays_enabled_until_last_concurrent_writer_exits(spark):
    session = spark.newSession()
    session.conf.set(_FREE_SHUFFLE_FILES, "false")
    writers = [_shuffle_cleanup(session) for _ in range(2)]
    conf_values = []
    for writer in writers:
        writer.__enter__()
    for writer in writers:
        writer.__exit__(None, None, None)
        conf_values.append(session.conf.get(_FREE_SHUFFLE_FILES))
    assert conf_values == ["true", "false"]


def test_failed_write_restores_shuffle_cleanup_setting(spark):
    session = spark.newSession()
    session.conf.set(_FREE_SHUFFLE_FILES, "false")
    failing_expr = when(col("id") > 0, col("id")).otherwise(
        raise_error("no rows today")
    )
    with pytest.raises(PySparkException, match="no rows today"):
        stored(session.range(1).select(failing_expr.alias("id")))
    assert session.conf.get(_FREE_SHUFFLE_FILES) == "false"
