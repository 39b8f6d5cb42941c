"""Nearest neighbours equal a brute-force search, however the rows are cut."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from encore.operators.neighbours import _cuts, _strip_of, nearest_neighbours


@pytest.mark.parametrize("rows,strip", [(120, 7), (120, 2), (3, 50), (0, 5)])
def test_neighbours_match_brute_force(spark, rows, strip):
    rng = random.Random(rows + strip)
    # A third of the rows are equal, and a coarse grid makes many ties.
    points = {f"r{i:03d}": (1.0, 1.0) if i % 3 == 0 else (rng.randint(0, 9) / 2, float(rng.randint(0, 3))) for i in range(rows)}
    table = spark.createDataFrame([(name, *at) for name, at in points.items()], "name string, x double, y double")
    found = {}
    for row in nearest_neighbours(table, "name", ["x", "y"], 4, strip).orderBy("name", "rank").collect():
        found.setdefault(row.name, []).append((row.distance, row.near_id))
    expected = {
        name: sorted((round(math.dist(at, other), 9), near) for near, other in points.items() if near != name)[:4]
        for name, at in points.items()
    }
    assert found == expected


def test_strips_are_short_in_the_widest_column():
    rng = random.Random(5)
    points = np.array([(rng.random(), 100 * rng.random()) for _ in range(1000)])
    strips = _strip_of(points, _cuts(points, 50))
    parts = [points[strips == strip] for strip in set(strips)]
    assert max(map(len, parts)) <= 50
    assert max(np.ptp(part[:, 1]) for part in parts) < 12


def test_strips_of_few_values_end():
    points = np.array([(0.0, float(i > 0)) for i in range(90)])
    assert sorted(np.bincount(_strip_of(points, _cuts(points, 10)))) == [1, 89]
