"""A task's share of the cells is bounded, whatever the size of files and tables."""

from __future__ import annotations

import re

import pytest

from climgrid.operators import cells as c
from climgrid.plans import job


def assert_spread_first(df, capsys) -> None:
    """No delivered cells are aggregated before they are spread over all partitions."""
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    spread = [i for i, line in enumerate(lines) if "REPARTITION_BY_NUM" in line]
    assert spread
    assert not any("Aggregate" in line and "loaded_at" in line for line in lines[spread[-1]:])


@pytest.mark.parametrize("name", [
    "duplicate_cells",
    "display_tiles",
    "day_slices",
])
def test_cells_are_spread_before_they_are_aggregated(spark, small_folder, capsys, name):
    assert_spread_first(job(name)(spark, small_folder), capsys)


@pytest.mark.parametrize("name", [
    "box_tiles",
    "box_mean_tiles",
    "wrapped_box_tiles",
    "display_tiles",
    "day_slices",
])
def test_partitions_grow_with_the_cells(spark, mid_folder, capsys, monkeypatch, name):
    monkeypatch.setattr(c, "TASK_CELLS", 10)
    job(name)(spark, mid_folder).explain()
    partitions = re.findall(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert partitions and min(map(int, partitions)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
