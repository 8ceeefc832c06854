"""The shared checkpoint folder stays where the session put it."""

from __future__ import annotations

from climgrid.session import require_checkpoint_dir


def test_asking_again_keeps_the_checkpoint_folder(spark):
    first = require_checkpoint_dir(spark)
    assert {require_checkpoint_dir(spark) for _ in range(500)} == {first}
