"""Tests for the panel batching used to rank movies in a multi-block catalogue."""

import numpy as np
import pyarrow as pa

from matinee.limits import TILE_VECTORS
from matinee.operators.search.tiles import Panels

N_HITS = 5


def test_panel_blocks_are_ordered_by_turn_and_have_no_null_arrays(spark, settings):
    settings({TILE_VECTORS.setting: 3})

    def describe_blocks(blocks_by_turn):
        for turn, blocks in blocks_by_turn:
            for block in blocks:
                yield pa.table(
                    {"seen": [[turn, len(block), block["vector"].null_count]]}
                )

    df = spark.range(8).selectExpr(
        "0 AS tile", "1 - id % 2 AS turn", "IF(turn = 1, array(1F), NULL) AS vector"
    )
    block_stats_df = Panels(spark, 1, 1).on_panels(
        df, describe_blocks, "seen array<bigint>"
    )
    assert [row.seen for row in block_stats_df.collect()] == [
        [0, 3, 0],
        [0, 1, 0],
        [1, 3, 0],
        [1, 1, 0],
    ]
