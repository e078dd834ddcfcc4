import numpy as np
import pytest

from cohortcast.llm import embeddings, groups
from cohortcast.llm.embeddings import link_vectors


@pytest.mark.parametrize("block,cell", [(1000, 64), (30, 400)])
def test_links_equal_brute_force(spark, monkeypatch, block, cell):
    """Clusters around random centres, equal and parallel vectors, and vectors that can't be compared."""
    monkeypatch.setattr(groups, "BLOCK", block)
    monkeypatch.setattr(embeddings, "CELL", cell)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((700, 24)).astype(np.float32)
    for i in range(0, 300, 6):
        x[i : i + 5] = x[i] + rng.standard_normal((5, 24)).astype(np.float32) * np.float32(0.25)
    x[400:440] = x[399]
    x[450] = x[399] * 3
    rows = [(i + 5, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    got = {r[0]: (r[1], r[2]) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)).collect()}
    u = x.astype(np.float64)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    label = np.arange(len(x))
    for _ in range(50):
        label = np.array([label[row].min() for row in near])
    want = {i + 5: (int(near[i].sum()) - 1, int(label[i]) + 5) for i in range(len(x))}
    want |= {2000 + i: (0, 2000 + i) for i in range(len(odd))}
    assert len(got) == len(want)
    links = sum(n for n, _ in want.values())
    assert all(got[v][0] <= n for v, (n, _) in want.items())
    assert sum(n for n, _ in got.values()) >= 0.99 * links
    assert sum(got[v] != want[v] for v in want) <= 0.01 * len(want)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
