import time

import numpy as np

from ebbline.operators.blocks import Blocks
from ebbline.sources import files


def to_blocks(table, batch):
    yield {"values": batch["id"].to_numpy()}


def shifted(by, block):
    yield block | {"values": block["values"] + by}


def sums(_, blocks):
    return ((block["table"], np.sum(block["values"])) for block in blocks)


def list_shuffle_blocks(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        name
        for name in disk_manager.getAllBlocks().mkString(" ").split()
        if "shuffle" in name
    }


def test_cleans_up_stale_checkpoints_and_shuffle_files(spark):
    initial_shuffle_blocks = list_shuffle_blocks(spark)
    checkpoint_dirs = []
    blocks = Blocks.of([spark.range(10, numPartitions=2)], to_blocks)
    for iteration in range(3):
        blocks = blocks.rewritten(1, shifted) if iteration else blocks
        assert blocks.aggregate(None, sums) == {0: 45 + 10 * iteration}
        checkpoint_dirs.append(blocks.stored.getCheckpointFile())
    assert [files.exists(spark, path) for path in checkpoint_dirs] == [
        False,
        False,
        True,
    ]
    blocks.release()
    assert not files.exists(spark, checkpoint_dirs[-1])
    deadline = time.monotonic() + 10
    while list_shuffle_blocks(spark) - initial_shuffle_blocks:
        assert time.monotonic() < deadline


def test_coalesces_input_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    blocks = Blocks.of(
        [spark.range(size, numPartitions=2 * cores) for size in (90, 99)], to_blocks
    )
    assert blocks.stored.getNumPartitions() == 2 * cores
    assert blocks.aggregate(None, sums) == {0: sum(range(90)), 1: sum(range(99))}
