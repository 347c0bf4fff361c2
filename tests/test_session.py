"""Tests for temporary Spark configuration overrides."""

from blotter.session import (
    BROADCAST_BLOCK_SIZE_KEY,
    SMALL_BROADCAST_BLOCK_SIZE,
    small_broadcast_pieces,
)


def get_broadcast_block_size(spark):
    return (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .conf()
        .get(BROADCAST_BLOCK_SIZE_KEY, None)
    )


def test_broadcast_block_size_override_persists_until_last_context_exits(spark):
    first_context = small_broadcast_pieces(spark)
    second_context = small_broadcast_pieces(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert get_broadcast_block_size(spark) == SMALL_BROADCAST_BLOCK_SIZE
    assert get_broadcast_block_size(spark) is None


def test_user_configured_broadcast_block_size_is_not_overridden(spark):
    conf = spark.sparkContext._conf.set(BROADCAST_BLOCK_SIZE_KEY, "8m")
    try:
        with small_broadcast_pieces(spark):
            assert get_broadcast_block_size(spark) == "8m"
        assert get_broadcast_block_size(spark) == "8m"
    finally:
        conf._jconf.remove(BROADCAST_BLOCK_SIZE_KEY)
