"""Tests for routing samples to subtrees."""

from unittest.mock import Mock

import numpy as np

from sensorgrid.models.trees import nodes
from sensorgrid.models.trees.parts import SubtreeRouter, partition_samples
from sensorgrid.models.trees.samples import Samples, sample_dtype
from sensorgrid.runtime import ARROW_BATCH_SETTING
from tests.support import temporary_conf


def test_router_skips_filtered_samples_and_branches_without_subtrees(monkeypatch):
    top_nodes = nodes.make_leaves(7)
    split_slice = slice(3)
    top_nodes["node"], top_nodes["part"][3] = np.arange(7), 3
    top_nodes["feature"][split_slice], top_nodes["threshold"][split_slice] = 0, [
        10,
        4,
        50,
    ]
    top_nodes["left"][split_slice] = [1, 3, 5]
    block = np.zeros(100, sample_dtype(1))
    block["row"] = block["values"][:, 0] = np.arange(100)

    monkeypatch.setattr(nodes, "pick", Mock(wraps=nodes.pick))
    ((task_ids, (routed,)),) = SubtreeRouter([top_nodes], [1], 1).deal(
        block, lambda _, rows: rows["row"] % 2 == 0
    )
    assert task_ids.tolist() == [0] and routed["row"].tolist() == [0, 2]
    assert sum(len(call.args[1]) for call in nodes.pick.call_args_list) < len(block)


def test_partition_samples_combines_blocks_when_few_samples_are_selected(spark):
    def route_block(block):
        yield np.array([len(block)]), [block[block["label"] % 10 == 0]]

    samples = Samples.of(
        spark.range(0, 70, 1, 1), ["id"], ["id"], "id", are_stored=True
    )
    with temporary_conf(spark, {ARROW_BATCH_SETTING: "10"}):
        actual = partition_samples(
            samples.table, 1, route_block, are_few=True
        ).collect()
    assert [(row.task, row.n_rows) for row in actual] == [(60, 6), (10, 1)]
