"""Exact search, hard negatives and whitening against plain computations on the same rows."""

import math

import numpy as np
import pytest

from fleetreport.llm import bit_sliced_search, contour_whitening, queries, subset_sum_negatives

ODD = [None, [], [0.0, 0.0, 0.0], [float("nan"), 1.0, 0.0], [1.0, None, 0.0], [float("inf"), 0.0, 0.0], [0.5]]


def some_vectors(count, dimensions=11, seed=3):
    """Rows with ties, copies, vectors of other lengths and odd ones, and columns that the operators don't need."""
    rng = np.random.default_rng(seed)
    rows = [(i, [float(np.float32(c)) for c in rng.normal(0, 0.4, dimensions)], i % 4, "a", i) for i in range(count)]
    rows += [(count + i, rows[i % 7][1], i % 3, "b", i) for i in range(20)]
    rows += [(count + 30 + i, vector, 1, "c", i) for i, vector in enumerate(ODD)]
    rows += [rows[0], rows[5], (None, rows[1][1], 1, "d", 0), (count + 50, rows[2][1], None, "e", 0)]
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, Score string, x long").repartition(5)


def whole(rows, scale=256, labelled=False):
    """``vec_id -> components, label`` of the rows that count."""
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or vector is None or (labelled and label is None) or any(c is None or not math.isfinite(c) for c in vector):
            continue
        kept[vec_id] = [math.floor(c * scale) for c in vector], label
    return kept


def best(numbers, own, count):
    scores = [(-sum(a * b for a, b in zip(numbers[own][0], other[0])), i) for i, other in numbers.items() if i != own]
    return [(i, -score) for score, i in sorted(scores)[:count]]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(bit_sliced_search, "BLOCK_ROWS", 70)
    monkeypatch.setattr(bit_sliced_search, "QUERIES_AT_ONCE", 9)
    monkeypatch.setattr(subset_sum_negatives, "CANDIDATES_AT_ONCE", 70)
    monkeypatch.setattr(subset_sum_negatives, "ANCHORS_AT_ONCE", 9)


def test_sums_of_bitmaps():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 2**64, (n, 3), np.uint64) for n in (7, 0, 1, 12, 2)]
    def bits(bitmap):
        return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(int)

    expected = sum(bits(bitmap) << weight for weight, column in enumerate(columns) for bitmap in column)
    assert (sum(bits(total) << weight for weight, total in enumerate(bit_sliced_search.add_bitmaps(columns))) == expected).all()


def test_search_equals_comparing_with_every_vector(spark, small_blocks):
    rows = some_vectors(240)
    vectors, numbers = table(spark, rows), whole(rows)
    found = bit_sliced_search.top_matches(vectors, vectors.where("vec_id % 7 = 0"), 6)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    expected = {(q, n + 1, *match) for q in numbers if q % 7 == 0 for n, match in enumerate(best(numbers, q, 6))}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_among_fewer_vectors_than_asked_for(spark):
    rows = [(i, [1.0, -1.0], 0, "", 0) for i in range(3)]
    vectors = table(spark, rows)
    found = bit_sliced_search.top_matches(vectors, vectors, 5).collect()
    assert sorted(map(tuple, found)) == [(i, n + 1, j, 2 * 256**2) for i in range(3) for n, j in enumerate(sorted({0, 1, 2} - {i}))]
    assert bit_sliced_search.top_matches(vectors.where("false"), vectors, 5).count() == 0
    assert bit_sliced_search.top_matches(vectors, vectors.where("false"), 5).count() == 0


def test_hard_negatives_equal_comparing_with_every_vector(spark, small_blocks):
    rows = some_vectors(240)
    vectors, numbers = table(spark, rows), whole(rows, labelled=True)
    found = subset_sum_negatives.hard_negatives(vectors, vectors.where("vec_id % 8 = 0"), positives=4, negatives=3)
    expected = []
    for anchor in (i for i in numbers if i % 8 == 0):
        ranked = best(numbers, anchor, len(numbers))
        same = [(i, s) for i, s in ranked if numbers[i][1] == numbers[anchor][1]][:4]
        for positive, high in same:
            fitting = [(i, s) for i, s in ranked if numbers[i][1] != numbers[anchor][1] and 30 * high <= 100 * s <= 90 * high]
            expected += [(anchor, positive, n + 1, i, high, s) for n, (i, s) in enumerate(fitting[:3])]
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert subset_sum_negatives.hard_negatives(vectors.where("false"), vectors).count() == 0


def test_whitening_equals_dense_eigenvectors(spark):
    rows = some_vectors(240)
    found = contour_whitening.whiten(table(spark, rows), components=8).toPandas()
    kept = [(i, v) for i, v, *_ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v + [0.0] * (11 - len(v))] for _, v in kept])
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    expected_deviation = {i: sum(int(d) ** 2 for d in n * row - sums) for (i, _), row in zip(kept, x)}
    for component in range(1, 9):
        own = found[found["component"] == component]
        value, direction = values[-component], directions[:, -component]
        assert np.allclose(own["explained"], value / values.sum(), rtol=1e-9)
        whitened = {i: (row - sums / n) @ direction / math.sqrt(value) for (i, _), row in zip(kept, x)}
        known = own[own["vec_id"].notna()]
        assert [expected_deviation[i] for i in known["vec_id"]] == known["deviation"].tolist()
        mine, theirs = known["whitened"].to_numpy(), np.array([whitened[i] for i in known["vec_id"]])
        assert min(abs(mine - theirs).max(), abs(mine + theirs).max()) < 1e-7


def test_whitening_without_variance(spark):
    rows = [(i, [0.5, 0.25], 0, "", 0) for i in range(3)]
    assert contour_whitening.whiten(table(spark, rows)).count() == 0
    assert contour_whitening.whiten(table(spark, rows).where("false")).count() == 0
    line = contour_whitening.whiten(table(spark, [(i, [i / 8, i / 4], 0, "", 0) for i in range(5)])).collect()
    assert len(line) == 5 and abs(line[0].explained - 1) < 1e-12


@pytest.mark.parametrize("spread", ["even", "repeated", "steep", "few"])
def test_components_of_many_kinds_of_matrices(spread):
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    values = {"even": np.linspace(40, 1, 40), "repeated": np.r_[[9.0] * 3, [4.0] * 12, [1.0] * 25], "steep": np.geomspace(1e6, 1e-3, 40), "few": np.r_[[5, 3, 2], [0.0] * 37]}[spread]
    matrix = (turn * values) @ turn.T
    found, directions = contour_whitening.largest_components((matrix + matrix.T) / 2, 8)
    assert np.allclose(found, values[: len(found)], rtol=1e-9) and len(found) == (3 if spread == "few" else 8)
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)


def test_every_fiftieth_embedding_is_searched(spark, small):
    found = queries.nearest_vectors(spark, small)
    assert found.count() == 50 and found.select("query_id").distinct().count() == 10
