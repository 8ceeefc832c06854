"""Cells, the largest table, are shuffled once by jobs that look up a part of them."""

from __future__ import annotations

import pytest

from climgrid.operators import cells as c
from climgrid.operators import rasters
from climgrid.plans import job
from climgrid.sources import tables as t


@pytest.fixture
def large_lookups(spark, monkeypatch):
    """Lookups that grow with the requests are too large for a broadcast."""
    bounded_by_grid = ({"bx", "y", "columns"}, {"x", "y"})
    monkeypatch.setattr(c, "is_small", lambda df, *_: set(df.columns) in bounded_by_grid)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("name", [
    "box_mean_series",
    "box_tiles",
    "box_mean_tiles",
    "wrapped_box_tiles",
    "point_series",
])
def test_requested_cells_are_shuffled_once(spark, small_folder, capsys, large_lookups, name):
    job(name)(spark, small_folder).explain()
    # One shuffle of the cells and one of the requested days.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(uri") == 2


def test_the_first_level_of_a_pyramid_needs_no_second_shuffle(spark, small_folder, capsys):
    rasters.coarsen(rasters.pyramid_base(t.cell_values(spark, small_folder))).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
