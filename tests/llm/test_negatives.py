import numpy as np
import pytest

from martlake.llm import negatives

VECTORS = "vec_id long, embedding array<float>, label int, team string, x int"


def slow_negatives(rows, is_anchor, scale=256):
    """Every anchor against all rows, one by one."""
    dims = max(len(r[1] or []) for r in rows)
    good = [(i, lab, np.floor(scale * np.array([*v, *[0] * (dims - len(v))], float))) for i, v, lab, *_ in rows
            if None not in (i, lab, v) and all(c is not None and np.isfinite(c) for c in v)]
    found = []
    for i, label, x in good:
        if not is_anchor(i):
            continue
        ranked = sorted((-int(x @ y), j, other) for j, other, y in good if j != i)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [(n, j) for n, j, other in ranked if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found += [(i, positive, k, j, -p, -n) for k, (n, j) in enumerate(window, 1)]
    return sorted(found)


def test_hard_negatives_equal_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(negatives, "SPAN_BLOCKS", 5)
    monkeypatch.setattr(negatives, "GROUP_ANCHORS", 9)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = []
    for k in range(600):
        x = [float(c) for c in np.float32(centres[k % 12] / 3 + rng.normal(size=6) / 20)]
        rows.append((k, x if k % 3 else [0.5, 0.25, 0.0, 0.0, 0.0, -0.5], None if k % 50 == 9 else int(rng.integers(4)) if k % 5 else k % 12, "clash", k))
    rows += [(600, None, 1, "", 0), (None, [1.0] * 6, 1, "", 0), (602, [float("nan")] * 6, 1, "", 0), (603, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "", 0),
             (604, [float("inf")] * 6, 1, "", 0), (606, [], 1, "", 0), (609, [0.7, 0.2], 1, "", 0), (700, [0.3] * 6, 77, "", 0)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = negatives.hard_negatives(vectors, vectors.where("vec_id % 6 in (0, 4)"))
    assert sorted(tuple(r) for r in found.collect()) == slow_negatives(rows, lambda i: i % 6 in (0, 4))


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1, "", 0)], [(0, [], 1, "", 0), (1, [], 2, "", 0)], [(0, None, None, None, None)]])
def test_tables_without_partners_give_no_negatives(spark, rows):
    vectors = spark.createDataFrame(rows, VECTORS)
    assert negatives.hard_negatives(vectors, vectors).count() == 0


def test_scores_beyond_exact_numbers_are_refused(spark):
    vectors = spark.createDataFrame([(0, [1e9, 1.0], 1, "", 0)], VECTORS)
    with pytest.raises(ValueError, match="smaller scale"):
        negatives.hard_negatives(vectors, vectors)


@pytest.mark.parametrize("dims, bits", [(2, 1), (2, 4), (3, 3), (5, 2)])
def test_cells_that_follow_each_other_on_the_curve_are_neighbours(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    keys = [k.tobytes() for k in negatives.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_blocks_out_of_reach_are_skipped():
    x = np.array([[10.0, 0.0]])
    run = negatives.WindowSearch(np.array([1]), np.array([3]), x, np.array([[20.0]]), np.array([[60.0]]), False, 1)
    low, high = np.array([[-5.0, 0], [7, 0], [1, -9], [3, 0], [3, 0]]), np.array([[1.0, 9], [9, 9], [4, 9], [5, 0], [5, 0]])
    least, most = np.array([0, 0, 0, 3, 3]), np.array([9, 9, 9, 3, 4])
    assert run.needed(low, high, least, most).tolist() == [[False, False, True, False, True]]
    run.read(np.array([0]), np.array([8, 9, 7]), np.array([1, 3, 1]), np.array([[4.0, 0], [5, 0], [4, 1]]))
    assert [c.tolist() for c in run.best] == [[0], [40.0], [7]]
    assert run.needed(low, high, least, most).tolist() == [[False, False, True, False, True]]
    assert not run.needed(np.array([[2.0, 0]]), np.array([[3.9, 9]]), least[:1], most[:1]).any()
