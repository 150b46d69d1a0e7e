"""Tests for partitioning rows across workers."""

import pytest

from clickmill.training.totals import merge
from clickmill.training.waves import WaveLayout, WaveDataset


def test_layout_bounds_block_size_and_task_count_for_100_billion_rows(spark):
    layout = WaveLayout.plan(spark, 10**11, block_rows=2**15, workers=8000)
    single_wave_layout = layout.as_one_wave()
    assert 10**11 / (layout.waves * layout.blocks_per_wave) <= 2**15
    assert (
        10**11 / single_wave_layout.blocks_per_wave <= 2**15
        and single_wave_layout.workers < 50_000
    )


@pytest.mark.parametrize(
    "layout",
    [
        WaveLayout(3),
        WaveLayout(2, waves=3),
        WaveLayout(2, waves=70).as_one_wave(),
        WaveLayout(30),
    ],
)
def test_epoch_processes_each_row_exactly_once(spark, layout):
    def count_and_sum_ids(block):
        return {"n_rows": len(block), "id_sum": sum(block["id"].to_pylist())}

    with WaveDataset(spark.range(500), ["id"], ["id"], layout) as waves:
        assert merge(wave.add_up(count_and_sum_ids) for wave in waves) == {
            "n_rows": 500,
            "id_sum": sum(range(500)),
        }
