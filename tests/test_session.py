"""Session settings: shuffle partition sizing."""

from ledgerwise.session import INPUT_BYTES_PER_SHUFFLE_PARTITION, RECOMMENDED_CONF, shuffle_partitions_for


def test_small_inputs_still_use_every_core():
    assert shuffle_partitions_for(0, 8) == 16
    assert shuffle_partitions_for(10**9, 64) == 128


def test_partitions_follow_input_size_between_bounds():
    gib = INPUT_BYTES_PER_SHUFFLE_PARTITION
    assert shuffle_partitions_for(5000 * gib, 8000) == 16000
    assert shuffle_partitions_for(50000 * gib + 1, 8000) == 50001
    assert shuffle_partitions_for(100 * 10**12, 8000) == 93133
    assert shuffle_partitions_for(10**18, 8000) == 800000


def test_recommended_settings_enable_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
