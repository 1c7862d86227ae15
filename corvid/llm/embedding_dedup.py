"""Near-duplicate vectors by a pruned neighbour graph, built on overlapping shards.

1. *Shards.*  Every vector goes to the shards of its nearest few centroids.  A
   shard above ``shard_rows`` vectors is split into blocks by hash.
2. *Graph.*  In each block, a vector keeps near neighbours that no kept neighbour
   already covers (robust pruning).  The lists that a vector has from several
   blocks are united.
3. *Search.*  Every vector searches its own blocks: greedily from the medoids of the
   block's connected parts and from its own place, then onward through everything in range.
   In the other blocks of its shards it has no edges, and a greedy search would lose
   pairs, so it is compared with all of their vectors.
   A vector is crowded if its nearest CANDIDATES are all in range: edges may not lead out of such a group, so a
   search that meets a crowded vector is compared with its whole block instead.
   Each pair is verified in double precision and counted in one block only.
4. *Audit.*  The links of sampled vectors are compared with those of a full scan.
   Every vector counts alike, and small and large groups are judged apart, so a large
   group can't hide lost pairs.  While too few links are found, everything is repeated with more overlap, and at last, when
   that would cost as much, by comparing all vectors block by block.

Tasks hold a block of vectors and a block of queries.  They return one row per
vector, never the pairs.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.components import connected_components
from corvid.llm.repeats import staged

DEGREE = 24
CANDIDATES = 64
BEAM = 8
ALPHA = 1.2
#: Vectors of a task that search together.
QUERIES = 128
#: Vectors that fit the centroids, and centroids, at most.
SAMPLE_ROWS, CENTROIDS = 10_000, 2_048
#: The audit scans this many vectors at a time, until it has enough with links in small and in large groups, or has made all scans.
AUDIT_ROWS, AUDIT_LINKED, AUDIT_SCANS = 2_000, 200, 10
#: Links of a vector from which its group is a large one.
LARGE_GROUP = 10


def unit_rows(vectors: pd.Series | list) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centroids(sample: np.ndarray, k: int, passes: int = 8) -> np.ndarray:
    """Directions of ``k`` clusters of the sample (spherical k-means from spread-out rows)."""
    found = sample[np.linspace(0, len(sample) - 1, k).astype(int)]
    for _ in range(passes if k > 1 else 0):
        own = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 0, sums / np.where(size > 0, size, 1), found)
    return found


def pruned_neighbours(x: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Up to DEGREE neighbours per row, filled up with the row itself: near ones that no nearer kept one covers.

    Also tells which rows are crowded: more rows than the candidates may have a cosine of ``least`` or more.
    """
    n, width = len(x), min(CANDIDATES, len(x))
    near = np.empty((n, width), np.int32)
    for i in range(0, n, 1024):
        similar = x[i:i + 1024] @ x.T
        top = np.argpartition(-similar, width - 1, axis=1)[:, :width] if width < n else np.broadcast_to(np.arange(n), similar.shape)
        near[i:i + 1024] = np.take_along_axis(top, np.argsort(-np.take_along_axis(similar, top, 1), axis=1, kind="stable"), 1)
    rows, kept = np.arange(n), np.repeat(np.arange(n, dtype=np.int32)[:, None], DEGREE, 1)
    distance = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,ncd->nc", x, x[near])))
    is_open, filled = near != rows[:, None], np.zeros(n, int)
    for _ in range(DEGREE):
        best = is_open.argmax(1)
        some = is_open[rows, best]
        if not some.any():
            break
        chosen = near[rows, best]
        kept[rows[some], filled[some]] = chosen[some]
        filled += some
        to_chosen = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,ncd->nc", x[chosen], x[near])))
        is_open &= ALPHA * to_chosen > distance
        is_open[rows, best] = False
    crowded = np.einsum("nd,nd->n", x, x[near[:, -1]]) >= least if width < n else np.zeros(n, bool)
    return kept, crowded


def medoids(x: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """The row nearest to the middle of each connected part of the graph."""
    root, before = np.arange(len(x)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, root[neighbours].min(1))
        np.minimum.at(root, neighbours.ravel(), np.repeat(root, neighbours.shape[1]))
        root = root[root]
    parts, part = np.unique(root, return_inverse=True)
    middle = np.zeros((len(parts), x.shape[1]))
    np.add.at(middle, part, x)
    order = np.lexsort((-np.einsum("nd,nd->n", x, middle[part]), part))
    return order[np.searchsorted(part[order], np.arange(len(parts)))]


def range_search(
    queries: np.ndarray, x: np.ndarray, neighbours: np.ndarray, crowded: np.ndarray, least: float, home: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row of ``x``) with a cosine of ``least`` or more that the graph leads to.

    A query that comes upon a crowded row in range is compared with all rows.
    ``home`` has the queries' own rows in ``x``: the search also sets out from there.
    """
    starts = medoids(x, neighbours)
    seen = np.zeros((len(queries), len(x)), bool)
    similar = queries @ x[starts].T
    top = np.argsort(-similar, axis=1, kind="stable")[:, :BEAM]
    beam, value = starts[top], np.take_along_axis(similar, top, 1)
    rows = np.arange(len(queries))[:, None]
    while True:  # greedy: until no neighbour of the beam is nearer than its members
        around = np.concatenate([beam, neighbours[beam].reshape(len(queries), -1)], 1)
        around.sort(axis=1)
        fresh = np.einsum("qd,qnd->qn", queries, x[around])
        fresh[:, 1:][around[:, 1:] == around[:, :-1]] = -2
        top = np.argsort(-fresh, axis=1, kind="stable")[:, :beam.shape[1]]
        best = np.take_along_axis(fresh, top, 1)
        if not (best > value + 1e-12).any():
            break
        beam, value = np.take_along_axis(around, top, 1), best
    seen[rows, beam] = True
    seen[rows[:, 0], home] = True
    query, place = np.nonzero(seen)
    # in range, edges lead both ways: a vector may be on no other's list
    source, target = np.repeat(np.arange(len(x)), neighbours.shape[1]), neighbours.ravel()
    edges = np.unique(np.concatenate([source * len(x) + target, target * len(x) + source]))
    ends, first = edges % len(x), np.searchsorted(edges, np.arange(len(x) + 1) * len(x))
    found, compared = [(np.zeros(0, int), np.zeros(0, int))], np.zeros(len(queries), bool)
    while len(query):  # range expansion
        inside = np.einsum("nd,nd->n", queries[query], x[place]) >= least
        query, place = query[inside], place[inside]
        compared[query[crowded[place]]] = True
        query, place = query[~compared[query]], place[~compared[query]]
        found.append((query, place))
        count = first[place + 1] - first[place]
        next_query = np.repeat(query, count)
        next_place = ends[np.arange(count.sum()) + np.repeat(first[place] - np.cumsum(count) + count, count)]
        new = ~seen[next_query, next_place]
        query, place = np.divmod(np.unique(next_query[new] * len(x) + next_place[new]), len(x))
        seen[query, place] = True
    query, place = (np.concatenate(f) for f in zip(*found))
    by_graph = ~compared[query]
    asked, row = np.nonzero(queries[compared] @ x.T >= least)
    return np.concatenate([query[by_graph], np.flatnonzero(compared)[asked]]), np.concatenate([place[by_graph], row])


def _lowest_linked(query: np.ndarray, found: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """One edge per node at most that connects what the pairs ``(query[a], found[b])`` connect."""
    nodes, place = np.unique(np.concatenate([query, found]), return_inverse=True)
    a, b, root, before = place[:len(query)][a], place[len(query):][b], np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        lowest = np.minimum(root[a], root[b])
        np.minimum.at(root, a, lowest)
        np.minimum.at(root, b, lowest)
    return pd.DataFrame({"node": nodes, "links": 0, "root": nodes[root]})[root != np.arange(len(nodes))]


def _search(placed: DataFrame, least: float, shard_rows: int, by_graph: bool = True) -> DataFrame:
    """``(node, links, root)``: parts of each node's number of links, and edges that connect the linked nodes.

    Without the graph, every vector is compared with all of its shards.
    """
    located = placed.select("node", "embedding", "shards", F.explode("shards").alias("shard"))
    sizes = located.groupBy("shard").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("blocks"))
    blocks = located.join(F.broadcast(sizes), "shard").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        neighbours, crowded = pruned_neighbours(unit_rows(group["embedding"]), least)
        return pd.DataFrame({"node": nodes, "near": list(nodes[neighbours]), "crowded": crowded})

    if by_graph:
        lists = blocks.select("shard", "block", "node", "embedding").groupBy("shard", "block").applyInPandas(build, "node long, near array<long>, crowded boolean")
        united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"), F.max("crowded").alias("crowded"))
        members = blocks.join(united, "node")
    else:
        members = blocks.withColumns({"near": F.array().cast("array<long>"), "crowded": F.lit(True)})
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = members.select("shard", "block", every_block.alias("asking"), "node", "embedding", "shards", "near", "crowded").unionByName(
        blocks.where("blocks > 1").select("shard", every_block.alias("block"), F.col("block").alias("asking"), "node", "embedding", "shards")
        .where("block != asking"), allowMissingColumns=True
    )

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        held = group["near"].notna().to_numpy()
        x, nodes, shards = unit_rows(group["embedding"]), group["node"].to_numpy(), np.stack(group["shards"])
        if not held.any():
            return pd.DataFrame({"node": nodes[:0], "links": 0, "root": nodes[:0]})
        asking = held if key[1] == key[2] else ~held
        order = np.argsort(nodes[held])
        known, own, crowded = nodes[held][order], x[held][order], group["crowded"][held].iloc[order].to_numpy(bool)
        neighbours = np.repeat(np.arange(len(known))[:, None], 2 * DEGREE, 1)
        for i, near in enumerate(group["near"][held].iloc[order]):
            at = np.minimum(np.searchsorted(known, near), len(known) - 1)
            at = at[known[at] == near][:2 * DEGREE]
            neighbours[i, :len(at)] = at
        links, edges = np.zeros(asking.sum(), int), []
        home = np.searchsorted(known, nodes[held])
        for first in range(0, len(links), QUERIES):
            part = slice(first, first + QUERIES)
            if by_graph and key[1] == key[2]:
                query, found = range_search(x[asking][part], own, neighbours, crowded, least, home[part])
            else:
                query, found = np.nonzero(x[asking][part] @ own.T >= least)
            # a pair that shares several shards counts in the first of them
            ours, theirs = shards[asking][part][query], shards[held][order][found]
            common = np.where((ours[:, :, None] == theirs[:, None]).any(2), ours, np.iinfo(ours.dtype).max).min(1)
            counted = (common == key[0]) & (nodes[asking][part][query] != known[found])
            links[part] = np.bincount(query[counted], minlength=len(links[part]))
            edges.append(_lowest_linked(nodes[asking][part], known, query, found))
        return pd.concat([pd.DataFrame({"node": nodes[asking], "links": links, "root": nodes[asking]})[links > 0], *edges])

    return tasks.groupBy("shard", "block", "asking").applyInPandas(search, "node long, links long, root long")


def _true_links(valid: DataFrame, asked: DataFrame, least: float) -> pd.DataFrame:
    """``node`` and ``true``, its number of links by a scan of all vectors, of the ``asked`` vectors that have any."""
    sample = asked.select("node", "embedding").toPandas()
    if sample.empty:
        return pd.DataFrame({"node": np.zeros(0, int), "true": np.zeros(0, int)})
    shared = valid.sparkSession.sparkContext.broadcast((sample["node"].to_numpy(), unit_rows(sample["embedding"])))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, x = shared.value
        true = np.zeros(len(nodes), int)
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.iloc[first:first + 1024]
                near = x @ unit_rows(part["embedding"]).T >= least
                true += (near & (nodes[:, None] != part["node"].to_numpy())).sum(1)
        yield pd.DataFrame({"node": nodes, "true": true})[true > 0]

    counts = valid.select("node", "embedding").mapInPandas(scan, "node long, true long")
    return counts.groupBy("node").agg(F.sum("true").alias("true")).toPandas()


def _audit_sample(valid: DataFrame, rows: int, least: float) -> pd.DataFrame:
    """``node`` and ``true`` number of links of sampled vectors with links."""
    parts, found = -(-rows // AUDIT_ROWS), []
    for part in range(min(parts, AUDIT_SCANS)):
        found.append(_true_links(valid, valid.where(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(parts)) == part), least))
        large = np.concatenate([f["true"] for f in found]) >= LARGE_GROUP
        if min(large.sum(), (~large).sum()) >= AUDIT_LINKED:
            break
    else:
        if not len(large) and parts > AUDIT_SCANS:
            warnings.warn(f"none of {AUDIT_SCANS * AUDIT_ROWS} sampled vectors has a link, so the share of links found is not known", stacklevel=4)
    return pd.concat(found)


def _audited(sample: pd.DataFrame, links: DataFrame) -> dict[str, float]:
    """Mean share of a sampled vector's links that the search found, for small and large groups, if the sample has them."""
    if sample.empty:
        return {}
    asked = links.sparkSession.createDataFrame(sample[["node"]])
    found = links.join(F.broadcast(asked), "node", "left_semi").toPandas().set_index("node")["links"]
    share = np.minimum(1, found.reindex(sample["node"], fill_value=0).to_numpy() / sample["true"].to_numpy())
    return pd.Series(share).groupby(np.where(sample["true"] >= LARGE_GROUP, "large", "small")).mean().to_dict()


def _linked(valid: DataFrame, count: int, least: float, recall: float, shard_rows: int) -> DataFrame:
    """What the search finds among ``count`` vectors of one length, repeated until the audit is content."""
    sample = valid.orderBy(F.xxhash64("node", F.lit(1))).limit(SAMPLE_ROWS).select("embedding").toPandas()
    k = int(min(CENTROIDS, len(sample), 1 + 2 * count // shard_rows))
    middle = valid.sparkSession.sparkContext.broadcast(centroids(unit_rows(sample["embedding"]), k))
    audit, overlap = _audit_sample(valid, count, least), min(2, k)
    while True:

        def place(batches: Iterator[pd.DataFrame], overlap: int = overlap) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    nearest = np.argsort(-(unit_rows(batch["embedding"]) @ middle.value.T), axis=1, kind="stable")[:, :overlap]
                    yield batch.assign(shards=list(nearest.astype(np.int32)))

        element = valid.schema["embedding"].dataType.simpleString()
        placed = staged(valid.select("node", "embedding").mapInPandas(place, f"node long, embedding {element}, shards array<int>"), "vector-shards")
        found = staged(_search(placed, least, shard_rows), "vector-links")
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        reached = _audited(audit, links)
        if all(share >= recall for share in reached.values()):
            return found
        shares = " and ".join(f"{share:.1%} of a vector's links in {size} groups" for size, share in reached.items())
        warnings.warn(f"found {shares} with {overlap} shards per vector; searching again with more", stacklevel=3)
        overlap *= 2
        if overlap**2 >= k:  # so many shards per vector cost as much as comparing all vectors
            together = valid.select("node", "embedding", F.array(F.lit(0)).alias("shards"))
            return staged(_search(together, least, shard_rows, by_graph=False), "vector-links")


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.95, recall: float = 0.95, shard_rows: int = 2_000, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (others with a cosine of ``least`` or more), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the row
    that has it.  Vectors link with others of their length.  Null, empty and zero vectors
    and those with null or non-finite parts link with nothing.  Repeated rows are vectors
    of their own.  An empty table gives an empty one.
    """
    rows = staged(vectors.select(id_column, F.col(vector_column).alias("embedding")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = rows.where(finite & F.exists("embedding", lambda v: v != 0))
    lengths = sound.groupBy(F.size("embedding").alias("size")).count().where("count > 1").orderBy("size").collect()
    alone = rows.select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"), F.lit(True).alias("kept"))
    if not lengths:
        return alone
    found = reduce(DataFrame.unionByName, [
        _linked(sound.where(F.size("embedding") == r["size"]), r["count"], least, recall, shard_rows) for r in lengths
    ])
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = rows.drop("embedding").join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = joined.groupBy("component").agg(F.min(id_column).alias("component_id")).hint("rebalance")
    return joined.join(lowest, "component").select(
        id_column, F.coalesce("links", F.lit(0)).alias("n_links"), "component_id", F.col(id_column).eqNullSafe(F.col("component_id")).alias("kept")
    )
