import numpy as np
import pytest

from vitrine.operators.look_alikes import look_alike_groups


def _by_hand(rows, least):
    """Groups by comparing all pairs and following links one by one."""
    alike = {i: set() for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if i != j and a is not None and b is not None and np.linalg.norm(a) * np.linalg.norm(b) > 0:
                if round(float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))), 6) >= least:
                    alike[i].add(j)
    found = []
    for i in alike:
        group, open_ = {i}, [i]
        while open_:
            new = alike[open_.pop()] - group
            group |= new
            open_ += new
        found.append((i, min(group), len(group), len(alike[i])))
    return sorted(found)


@pytest.mark.parametrize("pivots, block_rows", [(1, 4096), (12, 7)])
def test_groups_equal_those_of_all_pairs(spark, pivots, block_rows):
    """A chain around a circle whose ends are far apart, a dense cluster, copies, and vectors without a direction."""
    rng = np.random.default_rng(3)
    chain = [[float(np.cos(a)), float(np.sin(a)), 0.0] for a in np.arange(0, 3, 0.19)]
    dense = [[0.02 * x, 0.02 * y, -1.0] for x, y in rng.normal(size=(40, 2)).tolist()]
    odd = [[0.0, 0.0, 0.0], None, [0.0, 0.0, 5.0], [0.0, 0.0, 5.0], [0.0, 3.0, 4.0]]
    rows = [(int(i), v) for i, v in zip(rng.permutation(500), chain + dense + odd)]
    found = look_alike_groups(spark.createDataFrame(rows, "id long, vec array<double>"), 0.98, pivots, block_rows)
    assert sorted(tuple(r) for r in found.collect()) == _by_hand(rows, 0.98)


def test_empty_catalogue(spark):
    assert look_alike_groups(spark.createDataFrame([], "id long, vec array<double>")).count() == 0
