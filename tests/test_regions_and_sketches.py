"""Heat regions against a brute-force flood fill; sketches within their bounds."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from climgrid.operators import indices, rasters
from climgrid.sources import tables as t


def flood_fill(cells):
    """Regions by breadth-first search over 4-neighbours, without wrap in x."""
    todo, out = set(cells), {}
    while todo:
        start = todo.pop()
        region, frontier = [start], [start]
        while frontier:
            y, x = frontier.pop()
            for n in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                if n in todo:
                    todo.remove(n)
                    region.append(n)
                    frontier.append(n)
        rid = min(y * 1440 + x for y, x in region)
        for c in region:
            out[c] = (rid, len(region))
    return out


def test_labelling_matches_flood_fill_on_random_cells():
    rng = random.Random(7)
    # Made-up hot cells: dense random blobs, including cells on both grid edges.
    cells = {(rng.randrange(0, 40), rng.randrange(0, 40)) for _ in range(700)}
    cells |= {(5, 0), (5, 1439), (6, 1439), (719, 3)}
    pdf = pd.DataFrame({"uri": "u", "day": 0, "y": [c[0] for c in cells],
                        "x": [c[1] for c in cells]})
    got = rasters._label_regions(pdf, 1440)
    want = flood_fill(cells)
    assert len(got) == len(cells)
    for row in got.itertuples():
        assert (row.region_id, row.region_size) == want[(row.y, row.x)]
    assert want[(5, 0)] != want[(5, 1439)]


def test_hot_regions_on_archive_match_flood_fill(spark, mid_folder):
    cells = t.cell_values(spark, mid_folder)
    got = rasters.hot_regions(cells, threshold=300.0).collect()
    assert got
    by_day = {}
    for r in got:
        by_day.setdefault((r["uri"], r["day"]), {})[(r["y"], r["x"])] = (r["region_id"],
                                                                          r["region_size"])
    for labels in by_day.values():
        assert labels == flood_fill(set(labels))


def exact_rank_ok(values, q, slack):
    """Whether ``q`` is one of ``values`` with a rank within ``slack`` of the target."""
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == q]
    return ranks and min(abs(r - slack[0]) for r in ranks) <= slack[1]


def test_approx_cell_p90_within_rank_error(spark, mid_folder):
    cells = t.cell_values(spark, mid_folder)
    approx = {(r["variable"], r["y"], r["x"]): r for r in indices.approx_cell_p90(cells).collect()}
    values = (indices.valid_cells(cells).where("value IS NOT NULL AND NOT isnan(value)")
              .groupBy("variable", "y", "x").agg(F.collect_list("value").alias("v")).collect())
    assert len(values) == len(approx)
    for r in values:
        a = approx[(r["variable"], r["y"], r["x"])]
        n = len(r["v"])
        assert a["n_values"] == n
        assert exact_rank_ok(r["v"], a["p90"], (math.ceil(0.9 * n), 0.01 * n))


def test_approx_value_quantiles_within_rank_error(spark, mid_folder):
    cells = t.cell_values(spark, mid_folder)
    got = indices.approx_value_quantiles(cells).collect()
    values = {(r["uri"], r["variable"]): r["v"] for r in
              indices.valid_cells(cells, grid=indices.GRID)
              .where("value IS NOT NULL AND NOT isnan(value)")
              .groupBy("uri", "variable").agg(F.collect_list("value").alias("v")).collect()}
    for r in got:
        v = values.get((r["uri"], r["variable"]))
        if v is None:
            continue
        n = len(v)
        for p, name in ((0.02, "q02"), (0.5, "q50"), (0.98, "q98")):
            assert exact_rank_ok(v, r[name], (p * n, 0.01 * n + 1)), (r["uri"], name)


def test_approx_distinct_cells_within_five_percent(spark, mid_folder):
    cells = t.cell_values(spark, mid_folder)
    exact = {(r["uri"], r["variable"]): r for r in
             cells.groupBy("uri", "variable")
             .agg(F.count("*").alias("n"), F.count_distinct("day", "y", "x").alias("c"),
                  F.count_distinct("day").alias("d")).collect()}
    for r in indices.approx_distinct_cells(cells).collect():
        e = exact[(r["uri"], r["variable"])]
        assert r["n_rows"] == e["n"]
        assert abs(r["approx_cells"] - e["c"]) <= 0.05 * e["c"]
        assert abs(r["approx_days"] - e["d"]) <= 0.05 * e["d"]


def brute_runs(days_values, hot):
    """Maximal runs of consecutive qualifying days, by walking the days in order."""
    runs, cur = [], None
    for d in sorted(days_values):
        v = days_values[d]
        ok = v is not None and not math.isnan(v) and hot(v)
        if ok and cur is not None and d == cur[0] + cur[1]:
            cur[1] += 1
            cur[2] = max(cur[2], v)
        elif ok:
            cur = [d, 1, v]
            runs.append(cur)
        else:
            cur = None
    return [tuple(r) for r in runs]


def test_runs_match_a_walk_over_the_days(spark):
    from climgrid.operators.indices import heat_wave_events, longest_hot_spell

    # Made-up tasmax days of one cell: runs of 4 and 3 hot days, a gap day with
    # no cell, a fill day and a NaN day that break runs.
    vals = {0: 305.0, 1: 306.0, 2: 307.5, 3: 304.0, 4: 290.0, 5: 310.0, 6: 311.0, 8: 312.0,
            9: 313.0, 10: 314.0, 11: 1e20, 12: 305.0, 13: float("nan"), 14: 305.5}
    rows = [("f_2050.nc", "tasmax", d, 100, 200, v, 1e20, dt.datetime(2026, 1, 1))
            for d, v in vals.items()]
    cells = spark.createDataFrame(rows, "uri string, variable string, day int, y int, x int, "
                                        "raw float, fill_value float, loaded_at timestamp")
    masked_vals = {d: (None if v == 1e20 else v) for d, v in vals.items()}
    want = brute_runs(masked_vals, lambda v: v > 303.15)
    got = sorted((r["start_day"], r["n_days"], r["peak_value"])
                 for r in heat_wave_events(cells).collect())
    assert got == [w for w in want if w[1] >= 3]
    best = longest_hot_spell(cells).first()
    top = max(want, key=lambda r: (r[1], -r[0]))
    assert (best["max_run"], best["start_day"], best["n_hot"]) == (top[1], top[0],
                                                                   sum(r[1] for r in want))
