"""Tests for how stored training blocks are partitioned across tasks."""

import numpy as np

from wattmend.models import blocks


def test_partition_count_is_multiple_of_cores_regardless_of_split_size(
    spark, monkeypatch
):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    monkeypatch.setattr(blocks, "_MIN_TASK_ROWS", 1)
    monkeypatch.setattr(blocks, "_MAX_TASK_ROWS", 4)
    num_rows = 4 * num_cores + 1

    def to_blocks(batches):
        return (
            [np.array([row_id])]
            for batch in batches
            for row_id in batch["id"].to_pylist()
        )

    packed = blocks.BlockTable.pack(
        session.range(num_rows, numPartitions=1), to_blocks, num_rows
    )
    for block_table in (packed, packed.rewrite(list)):
        assert block_table.table.rdd.getNumPartitions() == 2 * num_cores
        assert block_table.total(blocks.add_up) == [sum(range(num_rows))]
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1k"
