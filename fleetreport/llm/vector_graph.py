"""Near-duplicate embeddings by range search in a robust-pruned flat graph.

Vectors are first grouped into regions around shared centroids, with those near a
border in every region that they are close to, so that a vector finds its
near copies in its own region.  In a region the graph is built on small
overlapping clusters: each vector keeps a few neighbours, none of which a closer
one makes redundant, and the clusters' adjacency lists are united.  A search
starts at the clusters' medoids, walks greedily to the vector asked for, and then
spreads as long as it meets vectors within range.  Every link is verified by the
cosine in double precision.

Exact copies are one vector in the graph.  A region with more vectors than a task
should hold is split into slices, and its vectors are looked up in all of them.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.components import connected_components
from fleetreport.llm.storage import stored

SIMILARITY = 0.95
REGION_ROWS = 4096
# At most so many centroids are broadcast; beyond them regions only get more slices.
MAX_REGIONS = 2048
CENTROID_SAMPLE = 20_000
# How much less similar than its own centroid another one may be for a vector to be in that region too.
BORDER = 0.1
CLUSTER_ROWS = 512
NEIGHBOURS = 24
# Out of the nearest so many the pruned neighbours are chosen; some random ones lead out of groups of near copies.
NEAREST, DISTANT = 40, 8
SPREAD = 1.2
BEAM = 32
QUERIES_AT_ONCE = 256
AUDITED = 200
LEAST_RECALL = 0.9


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """A few rounds of spherical k-means."""
    centres = sample[np.linspace(0, len(sample) - 1, k).astype(int)]
    for _ in range(6):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


def robust_prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each row of ``own`` the candidates that no closer kept one makes redundant; -1 fills up.

    ``candidates`` has a line of row numbers for each of them.
    """
    rows, near = np.arange(len(own)), vectors[candidates]
    gap = 1 - np.einsum("nd,ncd->nc", vectors[own], near)
    between = 1 - near @ near.transpose(0, 2, 1)
    gap[candidates == own[:, None]] = np.inf
    kept = np.full((len(own), NEIGHBOURS - DISTANT), -1)
    for i in range(kept.shape[1]):
        best = gap.argmin(axis=1)
        left = np.isfinite(gap[rows, best])
        if not left.any():
            break
        kept[left, i] = candidates[rows[left], best[left]]
        gap[SPREAD * between[rows, best] <= gap] = np.inf
        gap[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The united adjacency lists of overlapping clusters, and the clusters' medoids."""
    rng, size = np.random.default_rng(seed), len(vectors)
    k = -(-size // CLUSTER_ROWS)
    centres = _centroids(vectors[rng.permutation(size)], k)
    close = np.argsort(-(vectors @ centres.T), axis=1)[:, :2]
    lists, medoids = np.full((size, 2 * NEIGHBOURS), -1), []
    for cluster in range(k):
        members = rng.permutation(np.flatnonzero((close == cluster).any(axis=1)))
        # A cluster of very many near copies is built in parts.
        for part in np.array_split(members, -(-len(members) // (4 * CLUSTER_ROWS)) or 1):
            if not len(part):
                continue
            similar = vectors[part] @ vectors[part].T
            medoids.append(part[(vectors[part] @ centres[cluster]).argmax()])
            n = min(NEAREST + 1, len(part))
            nearest = part[np.argpartition(-similar, n - 1, axis=1)[:, :n]]
            distant = part[rng.integers(0, len(part), (len(part), DISTANT))]
            for start in range(0, len(part), QUERIES_AT_ONCE):
                own = part[start : start + QUERIES_AT_ONCE]
                place = np.where(close[own, 0] == cluster, 0, NEIGHBOURS)[:, None] + np.arange(NEIGHBOURS)
                block = slice(start, start + QUERIES_AT_ONCE)
                lists[own[:, None], place] = np.c_[robust_prune(vectors, own, nearest[block]), distant[block]]
    return np.c_[lists, _answered(lists, rng)], np.unique(medoids)


def _answered(lists: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each row some of those that list it, so that every row can be reached from its neighbours."""
    source, place = np.nonzero(lists >= 0)
    target, order = lists[source, place], rng.permutation(len(source))
    order = order[np.argsort(target[order], kind="stable")]
    source, target = source[order], target[order]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((len(lists), NEIGHBOURS), -1)
    back[target[nth < NEIGHBOURS], nth[nth < NEIGHBOURS]] = source[nth < NEIGHBOURS]
    return back


def range_search(
    vectors: np.ndarray, lists: np.ndarray, medoids: np.ndarray, queries: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of at least ``similarity`` that a search through the graph meets."""
    count = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors)), bool)
    entries = np.argsort(-(queries @ vectors[medoids].T), axis=1)[:, :BEAM]
    beam = np.full((len(queries), BEAM), -1)
    beam[:, : entries.shape[1]] = medoids[entries]
    score = np.where(beam >= 0, np.einsum("qd,qbd->qb", queries, vectors[beam]), -np.inf)
    done = beam < 0
    seen[count[:, None], np.where(beam >= 0, beam, beam[:, :1])] = True
    hits_q, hits_v = [], []

    def note(q: np.ndarray, v: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = s >= similarity
        hits_q.append(q[near])
        hits_v.append(v[near])
        return q[near], v[near]

    at = np.nonzero(beam >= 0)
    note(at[0], beam[at], score[at])
    while not done.all():
        best = np.where(done, -np.inf, score).argmax(axis=1)
        active = np.flatnonzero(~done[count, best])
        done[active, best[active]] = True
        following = lists[beam[active, best[active]]]
        new = (following >= 0) & ~seen[active[:, None], following]
        seen[active[:, None], np.where(following >= 0, following, beam[active, best[active]][:, None])] = True
        found = np.where(new, np.einsum("qd,qnd->qn", queries[active], vectors[following]), -np.inf)
        q, n = np.nonzero(new)
        note(active[q], following[q, n], found[q, n])
        all_scores, all_rows = np.c_[score[active], found], np.c_[beam[active], following]
        all_done = np.c_[done[active], ~new]
        best = np.argpartition(-all_scores, BEAM - 1, axis=1)[:, :BEAM]
        lines = np.arange(len(active))[:, None]
        score[active], beam[active], done[active] = all_scores[lines, best], all_rows[lines, best], all_done[lines, best]
    # From every vector in range to its neighbours, as long as new ones are in range.
    front_q, front_v = np.concatenate(hits_q), np.concatenate(hits_v)
    while len(front_q):
        next_q, next_v = [], []
        for start in range(0, len(front_q), 8192):
            own, following = front_q[start : start + 8192], lists[front_v[start : start + 8192]]
            line, place = np.nonzero(following >= 0)
            pair = np.unique(own[line] * len(vectors) + following[line, place])
            q, v = pair // len(vectors), pair % len(vectors)
            new = ~seen[q, v]
            q, v = q[new], v[new]
            seen[q, v] = True
            q, v = note(q, v, np.einsum("nd,nd->n", queries[q], vectors[v]))
            next_q.append(q)
            next_v.append(v)
        front_q, front_v = np.concatenate(next_q), np.concatenate(next_v)
    pair = np.unique(np.concatenate(hits_q) * len(vectors) + np.concatenate(hits_v))
    return pair // len(vectors), pair % len(vectors)


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of each pair; every row points at the first row of its group."""
    while True:
        first, second = root[a], root[b]
        apart = first != second
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(first, second)[apart], np.minimum(first, second)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _search_slice(similarity: float):
    """Builds the graph of one slice of a region and looks up the vectors at home in the region."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("stored", "descending")])
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        held, asked = table["stored"].to_numpy(), table["home"].to_numpy()
        vectors = np.stack(table["unit"].to_numpy())
        nodes = np.flatnonzero(held)
        root, n_links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        if len(nodes):
            lists, medoids = build_graph(vectors[nodes])
            for block in np.split(own := np.flatnonzero(asked), range(QUERIES_AT_ONCE, len(own), QUERIES_AT_ONCE)):
                if not len(block):
                    continue
                q, v = range_search(vectors[nodes], lists, medoids, vectors[block], similarity)
                q, v = block[q], nodes[v]
                q, v = q[ids[q] != ids[v]], v[ids[q] != ids[v]]
                np.add.at(n_links, q, copies[v])
                _join_groups(root, q, v)
        told = asked | (root != np.arange(len(ids)))
        return pa.table({"id": ids[told], "n_links": n_links[told], "root": ids[root[told]]})

    return run


def _placed(classes: DataFrame, rows: int) -> DataFrame:
    """``id, copies, unit, region, home``: each vector in its own region and in those whose border is near."""
    sample = classes.orderBy(F.xxhash64("id")).limit(CENTROID_SAMPLE).select("unit").toPandas()
    k = min(-(-rows // REGION_ROWS), MAX_REGIONS, len(sample))
    centres = classes.sparkSession.sparkContext.broadcast(_centroids(np.stack(sample["unit"]), k))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            close = np.stack(batch["unit"].to_numpy(zero_copy_only=False)) @ centres.value.T
            row, region = np.nonzero(close >= close.max(axis=1, keepdims=True) - BORDER)
            home = pa.array(close.argmax(axis=1)[row] == region)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(region), home], [*batch.schema.names, "region", "home"])

    return classes.mapInArrow(place, "id long, copies long, unit array<double>, region long, home boolean")


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are left out.
    Two vectors are linked if their cosine is at least ``similarity``;
    ``component_id`` is the least ``vec_id`` that links lead to, and that vector is
    ``kept``.  Vectors that are null, zero, or hold null or non-finite components
    have no links.  A shorter vector counts as ending in zeros.  Of several rows
    with one ``vec_id`` the least embedding counts; rows without one are left out.

    A warning is given if the links of a sample of vectors, compared with all
    others, show that fewer than nine tenths were found.
    """
    rows = (
        vectors.where("vec_id is not null")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    )
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    scaled = F.when(sound & (largest > 0), F.transform("embedding", lambda x: x / largest))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    rows = stored(
        rows.select("vec_id", scaled.alias("scaled"))
        .select("vec_id", F.transform("scaled", lambda x: x / length).alias("unit"))
        .withColumn("print", F.struct(F.xxhash64("unit"), F.hash("unit"))),
        "vectors",
    )
    known = rows.where("unit is not null")
    classes = known.groupBy("print").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    classes = stored(classes, "vector-classes")
    count, size = classes.agg(F.count("*"), F.max(F.size("unit"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    padding = F.array_repeat(F.lit(0.0), F.lit(size) - F.size("unit"))
    graph = classes.select("id", "copies", F.concat("unit", padding).alias("unit"))
    placed = stored(_placed(graph, count), "vector-regions")
    slices = placed.groupBy("region").agg(F.ceil(F.count("*") / (4 * REGION_ROWS)).alias("slices"))
    own = F.pmod(F.xxhash64("id"), "slices")
    everywhere = F.when(F.col("home"), F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).otherwise(F.array(own))
    found = (
        placed.join(slices, "region")
        .select("*", own.alias("own"), F.explode(everywhere).alias("slice"))
        .select("id", "copies", "unit", "home", (F.col("own") == F.col("slice")).alias("stored"), "region", "slice")
        .groupBy("region", "slice")
        .applyInArrow(_search_slice(similarity), "id long, n_links long, root long")
    )
    found = stored(found, "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("n_links").alias("others")).join(groups, F.col("id") == F.col("node"), "left")
    by_class = classes.join(linked, "id", "left").select(
        "print", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    result = rows.select("vec_id", "print").join(by_class, "print", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
    recall = audited_recall(graph, linked.select("id", "others"), similarity)
    if recall < LEAST_RECALL:
        warnings.warn(f"only {recall:.2f} of the links of {AUDITED} sampled vectors were found", stacklevel=2)
    return result


def audited_recall(graph: DataFrame, linked: DataFrame, similarity: float) -> float:
    """The share of all links of a bounded sample of vectors that the search found.

    ``graph`` has ``id, copies, unit``, ``linked`` the number of ``others`` found
    for each ``id``.  The sample is compared with every vector, block by block.
    """
    sample = graph.orderBy(F.xxhash64("id", F.lit("audit"))).limit(AUDITED).select("id", "unit").toPandas()
    asked = graph.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), np.stack(sample["unit"])))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = asked.value
        for batch in batches:
            if batch.num_rows:
                close = np.stack(batch["unit"].to_numpy(zero_copy_only=False)) @ vectors.T >= similarity
                close &= batch["id"].to_numpy()[:, None] != ids
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(batch["copies"].to_numpy() @ close)], ["id", "n"])

    true = graph.mapInArrow(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    wanted, met = true.join(linked, "id", "left").agg(F.sum("n"), F.sum(F.least("n", F.coalesce("others", F.lit(0))))).first()
    return met / wanted if wanted else 1.0
