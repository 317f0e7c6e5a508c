"""The sizing helper scales shuffle partitions with input volume."""

from taskpulse.session import recommended_conf


def test_partitions_follow_input_size():
    small = recommended_conf(10 << 20, total_cores=8)
    large = recommended_conf(100 << 40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
