"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tripcast.llm import vector_dedup
from tripcast.llm.vector_dedup import STEPS, cells, lattice_points, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id long"


def plain_groups(rows, cosine=0.9):
    """Links and components by comparing every two vectors."""
    fine = [(i, np.array(v, np.float64)) for i, v, *_ in rows
            if v is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for a, (i, v) in enumerate(fine):
        for j, w in fine[a + 1:]:
            if len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for start in sorted(links):
        reach = [start] if start not in out else []
        while reach:
            at = reach.pop()
            if at not in out:
                out[at] = (len(links[at]), start, at == start)
                reach += links[at]
    return out


def made_up_vectors(count: int, seed: int) -> list[tuple]:
    """Vectors invented for the test: clusters around random centres, copies, and unusable rows."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((12, 24))
    rows = []
    for i in range(count):
        vector = centres[i % 12] + draw.standard_normal(24) * draw.choice([0.0, 0.1, 0.25, 2.0])
        rows.append((i * 3, [float(np.float32(x)) for x in vector], 0, 7))
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], []]
    return rows + [(100_000 + k, vector, None, None) for k, vector in enumerate(odd)]


def test_lattice_points_are_the_nearest():
    draw = np.random.default_rng(1)
    places = draw.uniform(-3, 3, (200, 8))
    points = lattice_points(places)
    assert len(STEPS) == 240 and (points.sum(axis=1) % 2 == 0).all()
    own = ((places - points) ** 2).sum(axis=1)
    assert (own[:, None] <= ((places[:, None] - points[:, None] - STEPS) ** 2).sum(axis=2) + 1e-9).all()


def test_every_vector_has_two_cells_per_table():
    keys = cells(np.random.default_rng(2).standard_normal((50, 16)), 3, 2, 1)
    assert keys.shape == (50, 6) and (keys[:, ::2] != keys[:, 1::2]).all()


@pytest.mark.parametrize("part_rows", [1000, 20])
def test_links_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", part_rows)
    rows = made_up_vectors(400, 5)
    truth = plain_groups(rows)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept)
             for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found.keys() == truth.keys()
    assert all(found[i][0] <= truth[i][0] for i in truth)
    total = sum(links for links, *_ in truth.values())
    assert sum(links for links, *_ in found.values()) >= 0.98 * total > 0
    assert sum(found[i][1:] == truth[i][1:] for i in truth) >= 0.98 * len(truth)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
