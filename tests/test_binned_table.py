"""Tests for binning and packing training rows, using synthetic data."""

from unittest.mock import patch

import numpy as np

from wattmend.models.boosting import BinnedTable


def test_features_are_transferred_as_one_column_and_stay_aligned_with_labels(spark):
    digits_df = spark.range(1_000, numPartitions=2).selectExpr(
        "id",
        "id % 10 AS a",
        "double(id div 10 % 10) AS b",
        "int(id div 100) AS c",
        "double(id) AS label",
    )
    with patch.object(
        type(digits_df),
        "mapInArrow",
        autospec=True,
        side_effect=type(digits_df).mapInArrow,
    ) as map_spy:
        table = BinnedTable.of(digits_df, ["a", "b", "c"], "label", ["id"], 64, 1_000)

    def select_labels_matching_bins(blocks):
        for bins, residual, _ in blocks:
            label = residual + 499.5
            yield label[label == np.array([1, 10, 100]) @ bins]

    matching_rows = table.blocks.to_column(
        "label", select_labels_matching_bins
    ).collect()
    assert sorted(row.label for row in matching_rows) == list(range(1_000))
    assert [len(call.args[0].columns) for call in map_spy.call_args_list] == [2, 3]
