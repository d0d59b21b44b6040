import itertools
import re

import numpy as np
import pytest
import xxhash

from fleetreport.llm import simhash_anchors, vector_graph
from fleetreport.llm.components import connected_components


def least_reachable(nodes, links):
    """Component names by repeated relabelling."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [words[i : i + size] for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (300, 200), (None, 5), (5, None)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    whole = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == least_reachable({n for link in whole for n in link}, whole)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_every_close_pair_meets_at_an_anchor(distance):
    rng = np.random.default_rng(distance)
    a = rng.integers(-(2**63), 2**63 - 1, 3000)
    b = a.copy()
    for _ in range(distance):
        b ^= np.int64(1) << rng.integers(0, 63, len(a))
    met = np.zeros(len(a), bool)
    for half in (0, 32):
        meeting = []
        for prints in (a, b):
            rows, found = simhash_anchors.anchors((prints >> half) & (2**31 - 1))
            meeting.append(set(zip(rows.tolist(), found.tolist())))
        met[[row for row, _ in meeting[0] & meeting[1]]] = True
    assert met.all()


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(f"word{w}" for w in rng.integers(0, 500, 400)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "One two", "one TWO three", "é É İ ß", "x\x0by\x0cz\x1cw", *base, base[0], base[1].upper()]
    for text in base[:4]:
        for _ in range(10):
            words = text.split()
            words[rng.integers(0, 400)] = "changed"
            texts.append(" ".join(words))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(9, base[1], "again")]
    found = simhash_anchors.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    links = [(a, b) for (a, p), (b, q) in itertools.combinations(prints, 2) if (p ^ q).bit_count() <= 3]
    name = least_reachable(range(len(texts)), links)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted((i, f"{p:016x}", name[i]) for i, p in prints)
    assert len(set(name.values())) < len(texts) - 10


def test_near_duplicates_of_no_documents(spark):
    assert simhash_anchors.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 32))
    near = np.concatenate([c + rng.normal(scale=s, size=(6, 32)) for c, s in zip(centres, np.linspace(0, 0.4, 300))])
    vectors = np.concatenate([near, np.repeat(near[:1], 50, axis=0)])
    odd = [None, [], [0.0] * 32, [1.0, None] + [0.0] * 30, [float("nan")] * 32, [float("inf")] * 32]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(10_000 + i, v, None) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vector_graph.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counts <= close.sum(axis=1)).all()
    assert counts.sum() >= 0.99 * close.sum() > 0
    name = least_reachable(range(len(vectors)), list(zip(*np.nonzero(np.triu(close)))))
    assert np.mean([found[i].component_id == name[i] for i in range(len(vectors))]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all((found[10_000 + i].n_links, found[10_000 + i].component_id) == (0, 10_000 + i) for i in range(len(odd)))
    assert len(found) == len(rows)


def test_no_usable_vectors(spark):
    assert vector_graph.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    only = vector_graph.link_vectors(spark.createDataFrame([(4, None)], "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in only] == [(4, 0, 4, True)]
