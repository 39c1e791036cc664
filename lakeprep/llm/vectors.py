"""Find near copies among embeddings with navigable small-world graphs.

Vectors with the same label are dealt into shards. Every shard gets a hierarchical
navigable small-world graph, and every vector of the label is looked up in every
shard: a beam search finds the neighbourhood, then all vectors within the
threshold are collected from neighbour to neighbour. A sample of the lookups is
repeated by brute force; while too few of the links and nearest neighbours are found,
the beam is widened. The nearest ones count at any distance, as links between two
shards can be too rare to judge by.
Links count only if the cosine in double precision reaches the threshold.

Equal vectors are folded into one before the search.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.components import components
from lakeprep.llm.tasks import ship_code
from lakeprep.session import shared_root

THRESHOLD = 0.93
#: Distinct vectors of a shard at most, on average.
SHARD = 8192
#: Neighbours that a vector keeps on the upper layers; twice as many on the lowest.
NEIGHBOURS = 12
BEAM = 32
#: Lookups that are repeated by brute force in each shard, the nearest neighbours that each has to find besides its
#: links, and the share of them to find on average.
AUDITED = 64
NEAREST = 10
RECALL = 0.99
#: Vector components that are compared by brute force in the time that a beam takes for each of its vectors.
COMPARED = 40_000
#: The search works in single precision and looks this much below the threshold.
SLACK = 1e-4


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, for cosine similarity."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n = len(vectors)
        draws = np.random.default_rng(n).random(n)
        self.level = np.minimum(-np.log(1 - draws) / np.log(NEIGHBOURS), 12).astype(int)
        self.near: list[dict[int, np.ndarray]] = [{} for _ in range(self.level.max(initial=0) + 1)]
        self.entry = 0
        for i in range(n):
            self._insert(i)

    def _beam(self, query: np.ndarray, start: list[int], layer: int, beam: int) -> list[tuple[float, int]]:
        """The ``beam`` best vectors found from ``start``, best first."""
        near, seen = self.near[layer], set(start)
        best = [(float(self.vectors[x] @ query), x) for x in start]
        open_ = [(-s, x) for s, x in best]
        best.sort()
        open_.sort()
        while open_:
            s, x = heappop(open_)
            if -s < best[0][0] and len(best) >= beam:
                break
            new = [y for y in near[x].tolist() if y not in seen]
            if not new:
                continue
            seen.update(new)
            for s, y in zip((self.vectors[new] @ query).tolist(), new, strict=True):
                if len(best) < beam:
                    heappush(best, (s, y))
                elif s > best[0][0]:
                    heapreplace(best, (s, y))
                else:
                    continue
                heappush(open_, (-s, y))
        return sorted(best, reverse=True)

    def _spread(self, found: list[tuple[float, int]], most: int) -> np.ndarray:
        """Neighbours in different directions first, then the closest ones."""
        ids = np.array([x for _, x in found])
        own = np.array([s for s, _ in found])
        between = self.vectors[ids] @ self.vectors[ids].T
        taken: list[int] = []
        closest = np.full(len(ids), -2.0)
        for k in range(len(ids)):
            if own[k] > closest[k]:
                taken.append(k)
                np.maximum(closest, between[k], out=closest)
                if len(taken) == most:
                    break
        rest = [k for k in range(len(ids)) if k not in set(taken)][: most - len(taken)]
        return ids[taken + rest]

    def _insert(self, i: int) -> None:
        query, top = self.vectors[i], self.level[i]
        start = [self.entry]
        if i:
            for layer in range(self.level[self.entry], top, -1):
                start = [self._beam(query, start, layer, 1)[0][1]]
            for layer in range(min(top, self.level[self.entry]), -1, -1):
                found = self._beam(query, start, layer, BEAM)
                most = NEIGHBOURS * (2 if layer == 0 else 1)
                near = self.near[layer]
                near[i] = self._spread(found, NEIGHBOURS)
                for x in near[i].tolist():
                    near[x] = np.append(near[x], i)
                    if len(near[x]) > most + NEIGHBOURS:
                        sims = self.vectors[near[x]] @ self.vectors[x]
                        order = np.argsort(-sims)
                        near[x] = self._spread(list(zip(sims[order], near[x][order], strict=True)), most)
                start = [x for _, x in found]
        for layer in range(top + 1):
            self.near[layer].setdefault(i, np.zeros(0, int))
        if i == 0 or top > self.level[self.entry]:
            self.entry = i

    def within(self, query: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Vectors with a similarity of ``least`` or more, as far as the search gets."""
        if beam >= len(self.vectors):
            return np.flatnonzero(self.vectors @ query >= least)
        start = [self.entry]
        for layer in range(self.level[self.entry], 0, -1):
            start = [self._beam(query, start, layer, 1)[0][1]]
        found = self._beam(query, start, 0, beam)
        edge = np.array([x for s, x in found if s >= least], int)
        if len(edge) < len(found):
            return edge
        # All of the beam is within the threshold: go on from neighbour to neighbour.
        seen = np.zeros(len(self.vectors), bool)
        seen[edge] = True
        inside = [edge]
        while len(edge):
            new = np.unique(np.concatenate([self.near[0][x] for x in edge.tolist()]))
            new = new[~seen[new]]
            seen[new] = True
            edge = new[self.vectors[new] @ query >= least]
            inside.append(edge)
        return np.concatenate(inside)


def _unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def audited_beam(graph: SmallWorld, queries: np.ndarray, least: float) -> int:
    """The first beam, doubled as often as needed, that finds enough of the links and nearest neighbours of some queries.

    Once a wider beam would take longer than brute force, it is the whole graph, which is searched that way.
    """
    audits = []
    for query in queries[:: max(1, len(queries) // AUDITED)]:
        cosine = graph.vectors @ query
        nearest = np.partition(cosine, -min(NEAREST, len(cosine)))[-min(NEAREST, len(cosine))]
        # Rounding differs with the number of vectors that are multiplied at once.
        bound = min(least, float(nearest) - 1e-6)
        audits.append((query, bound, np.flatnonzero(cosine >= min(least, nearest))))
    beam = BEAM
    while beam == BEAM or beam * COMPARED <= graph.vectors.size:
        shares = [len(np.intersect1d(x, graph.within(q, bound, beam))) / len(x) for q, bound, x in audits]
        if np.mean(shares) >= RECALL:
            return beam
        beam *= 2
    return len(graph.vectors)


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Look the vectors of one shard up in another, or in the same one."""
    group = group.sort_values("id")
    index, asked = group[group["indexed"]], group[group["asks"]]
    if index.empty or asked.empty:
        return pd.DataFrame({"id": [], "n": [], "root": []}).astype("int64")
    own = bool(index["asks"].iloc[0])
    rows = np.array(index["vector"].tolist(), float)
    queries = rows if own else np.array(asked["vector"].tolist(), float)
    # Scaled to a largest component of 1, so that squares neither overflow nor vanish.
    rows /= np.abs(rows).max(1, keepdims=True)
    queries = rows if own else queries / np.abs(queries).max(1, keepdims=True)
    ids = index["id"].to_numpy() if own else np.concatenate([index["id"], asked["id"]])
    copies, asked_copies = index["copies"].to_numpy(), asked["copies"].to_numpy()
    squares = (rows**2).sum(1)
    graph, units = SmallWorld(_unit(rows)), _unit(queries)
    beam = audited_beam(graph, units, THRESHOLD - SLACK)
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    # Within a shard either end may find a link, or both: a mark for each pair, set by whichever does.
    linked = np.zeros((len(ids), len(ids)) if own else (0, 0), bool)
    for i, query in enumerate(queries):
        found = graph.within(units[i], THRESHOLD - SLACK, beam)
        cosine = rows[found] @ query / np.sqrt(squares[found] * (query @ query))
        found = found[cosine >= THRESHOLD]
        me = i if own else len(rows) + i
        if own:
            found = found[found != i]
            linked[i, found] = linked[found, i] = True
        else:
            links[found] += asked_copies[i]
            links[me] += copies[found].sum()
        joined = np.unique(np.append(root[found], root[me]))
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    for i, others in enumerate(linked):
        links[i] = copies[others].sum()
    return pd.DataFrame({"id": ids, "n": links, "root": root})


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors with the same label are linked if their cosine is 0.93 or more.
    ``n_links`` counts the other vectors linked directly, and ``component_id`` is the
    smallest ``vec_id`` that links lead to. Vectors with a null label and vectors that
    are null, empty, zero or hold a null, NaN or infinite component have no links.
    Vectors of different lengths are not compared. Repeated rows are linked like any
    equal vectors. Rows with a null ``vec_id`` are returned without links. An empty
    table gives an empty result. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    shared_root(spark)
    ship_code(spark)
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"))
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    key = ["label", "vector"]
    folded = (
        rows.where(usable)
        .groupBy(*key)
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("kind", F.struct("label", F.size("vector").alias("width")))
        .checkpoint()
    )
    shards = folded.groupBy("kind").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    own = F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("shards") - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    found = (
        folded.join(shards, "kind")
        .select("kind", "id", "copies", "vector", own.alias("own"), F.explode(meets).alias("pair"))
        .withColumn("indexed", F.col("pair.i") == F.col("own"))
        .withColumn("asks", F.col("pair.j") == F.col("own"))
        .groupBy("kind", "pair")
        .applyInPandas(lambda group: _search(group), "id long, n long, root long")
        .checkpoint()
    )
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    answers = (
        folded.join(counts, "id")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select(*key, (F.col("n") + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    )
    return (
        rows.join(answers, key, "left")
        .select(
            "vec_id",
            F.when(usable, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
            F.when(usable, F.coalesce("component", "vec_id")).otherwise(F.col("vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
