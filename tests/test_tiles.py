"""The work behind tiles and matrices."""

from __future__ import annotations

import pytest

from climgrid.plans import job


@pytest.mark.parametrize("name", ["file_day_matrices", "day_slices"])
def test_a_matrix_gathers_its_pixels_once(spark, small_folder, capsys, name):
    job(name)(spark, small_folder).explain()
    plan = capsys.readouterr().out
    assert "sort_array(" in plan
    assert "slice(lambda tile" in plan
