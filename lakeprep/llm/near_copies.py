"""Find near copies of documents with ProbMinHash, banding and an exact check.

Every shingle of a text sends arrivals, like a Poisson process whose rate is the
shingle's count, to the registers of the text's signature. A register keeps the
shingle that arrived first, and the process ends once no later arrival can come
first anywhere. Two texts agree in a register with the probability Jaccard
similarity of their shingle counts. A text that repeats shingles gets a second
signature in which each counts once, so that texts are also found if they only
repeat them a different number of times. Texts that agree in all registers of a
band are candidates. The candidates' families are then compared by their sets of
shingles, and texts whose Jaccard similarity reaches the threshold are linked.

Equal texts are folded into one before anything else and unfolded at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.components import components, local_roots
from lakeprep.llm.shingles import mixed, shingle_hashes
from lakeprep.llm.tasks import ship_code
from lakeprep.session import shared_root

WIDTH = 5
THRESHOLD = 0.8
#: At a similarity of 0.8, a pair shares a band with probability 0.9965; at 0.4 with 0.04.
BANDS, ROWS = 24, 7
#: A prime, so that steps of any size visit every register.
REGISTERS = 173
#: Texts that are hashed together, and shingles that are compared in one task.
TOGETHER = 500
COMPARED = 2_000_000
_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """ProbMinHash signatures, a row for each (shingles, counts)."""
    n = len(sets)
    shingles = np.concatenate([s for s, _ in sets]) if n else np.zeros(0, np.uint64)
    rate = np.concatenate([c for _, c in sets]).astype(float) if n else np.zeros(0)
    base = np.repeat(np.arange(n) * REGISTERS, [len(s) for s, _ in sets])
    first = np.full(n * REGISTERS, np.inf)
    kept = np.zeros(n * REGISTERS, np.uint64)
    register = (mixed(shingles ^ _GAMMA) % np.uint64(REGISTERS)).astype(np.int64)
    step = (mixed(shingles + _GAMMA) % np.uint64(REGISTERS - 1)).astype(np.int64) + 1
    time = np.zeros(len(shingles))
    for arrival in range(REGISTERS):
        drawn = mixed(shingles + np.uint64((arrival + 1) * int(_GAMMA) % 2**64))
        # A shingle visits each register once; the waits grow as fewer are left.
        wait = -np.log((drawn >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
        time = time + wait * REGISTERS / ((REGISTERS - arrival) * rate)
        at = base + register
        np.minimum.at(first, at, time)
        won = first[at] == time
        kept[at[won]] = shingles[won]
        latest = first.reshape(n, REGISTERS).max(1)
        open_ = time < latest[base // REGISTERS]
        if not open_.any():
            break
        shingles, rate, base, step, time = shingles[open_], rate[open_], base[open_], step[open_], time[open_]
        register = (register[open_] + step) % REGISTERS
    return kept.reshape(n, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signature[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _GAMMA, bands.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys + bands[:, :, row])
    return keys.view(np.int64)


def all_band_keys(sets: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The keys of each (shingles, counts), by counts and with every shingle counted once.

    Without repeated shingles both are the same, so texts with and without them can meet.
    """
    keys = list(band_keys(signatures(sets)))
    repeating = [i for i, (_, counts) in enumerate(sets) if (counts > 1).any()]
    if repeating:
        once = band_keys(signatures([(sets[i][0], np.ones_like(sets[i][1])) for i in repeating]))
        for i, more in zip(repeating, once, strict=True):
            keys[i] = np.union1d(keys[i], more)
    return keys


def similar_pairs(sets: list[np.ndarray], threshold: float) -> tuple[list[int], list[int]]:
    """All pairs of sets with a Jaccard similarity of ``threshold`` or more, by an index from element to sets."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_element = owner[np.argsort(element, kind="stable")]
    starts = np.cumsum(counts) - counts
    ends = np.cumsum(size)
    a: list[int] = []
    b: list[int] = []
    for i in range(len(sets)):
        own = element[ends[i] - size[i] : ends[i]]
        own = own[counts[own] > 1]
        n = counts[own]
        at = np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(by_element[at], minlength=len(sets))[:i]
        near = np.flatnonzero(shared >= threshold * (size[i] + size[:i] - shared))
        near = near[shared[near] > 0]
        a += [i] * len(near)
        b += near.tolist()
    return a, b


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            some = batch.iloc[at : at + TOGETHER]
            sets = [np.unique(s, return_counts=True) for s in shingle_hashes(list(some["text"]), WIDTH)]
            bands = all_band_keys(sets)
            yield pd.DataFrame(
                {
                    "id": some["id"].to_numpy(),
                    "copy_of": [hashlib.md5(t.encode(), usedforsecurity=False).digest() for t in some["text"]],
                    "size": [len(s) for s, _ in sets],
                    "bands": [x if len(s) else None for x, (s, _) in zip(bands, sets, strict=True)],
                }
            )


def _to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            some = batch.iloc[at : at + TOGETHER]
            # 32 bits are enough to compare the sets of a family.
            sets = [np.unique((s >> np.uint64(32)).astype("<u4")) for s in shingle_hashes(list(some["text"]), WIDTH)]
            yield some.drop(columns="text").assign(shingles=[s.tobytes() for s in sets])


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("id")
    ids = group["id"].to_numpy()
    pairs = similar_pairs([np.frombuffer(s, "<u4") for s in group["shingles"]], THRESHOLD)
    roots = ids[local_roots(len(ids), *pairs)] if len(ids) else ids
    return pd.DataFrame({"a": ids, "b": roots})[ids != roots]


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept``: the class of near copies of every document.

    Texts are near copies if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; classes are closed under that. A class is named by
    its smallest ``doc_id``, and ``kept`` marks that document. Null, empty and blank
    texts are near copies of equal texts only (null and empty are equal). A document
    with a null ``doc_id`` is a class of its own. Of repeated rows with one ``doc_id``
    all get the same answer. An empty table gives an empty result. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    ship_code(spark)
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    sketches = texts.mapInPandas(_sketch, "id long, copy_of binary, size long, bands array<long>").checkpoint()
    originals = (
        sketches.groupBy("copy_of")
        .agg(F.min("id").alias("id"), F.min("size").alias("size"), F.min("bands").alias("bands"))
        .checkpoint()
    )
    # Candidates: every text of a band is linked to the smallest one.
    banded = originals.select("id", F.explode("bands").alias("band"))
    smallest = banded.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(smallest, "band").select(F.col("id").alias("a"), "b").where("a <> b").distinct()
    families = components(near).join(originals.select(F.col("id").alias("node"), "size"), "node").checkpoint()
    # A family that is too large for one task is cut into parts, and every two parts meet in a task.
    totals = families.groupBy("component").agg(F.ceil(F.sum("size") / COMPARED).alias("parts"))
    tasks = max(1, int((families.agg(F.sum("size")).first()[0] or 0) // (COMPARED // 8)))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts").cast("int") - 1),
        lambda other: F.struct(
            F.col("component").alias("family"), F.least(part, other).alias("i"), F.greatest(part, other).alias("j")
        ),
    )
    alone = F.array(
        F.struct(
            F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("family"), F.lit(-1).alias("i"), F.lit(-1).alias("j")
        )
    )
    places = families.join(totals, "component").select(
        F.col("node").alias("id"), F.when(F.col("parts") > 1, meets).otherwise(alone).alias("groups")
    )
    links = (
        texts.join(places, "id")
        .mapInPandas(
            _to_sets, "id long, groups array<struct<family: long, i: int, j: int>>, shingles binary"
        )
        .select("id", "shingles", F.explode("groups").alias("group"))
        .groupBy("group")
        .applyInPandas(lambda group: _linked(group), "a long, b long")
    )
    classes = components(links)
    answers = (
        sketches.join(originals.select("copy_of", F.col("id").alias("node")), "copy_of")
        .join(classes, "node", "left")
        .groupBy("id")
        .agg(F.min(F.coalesce("component", "node")).alias("class_id"))
    )
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"))
        .join(answers.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document is kept by ``near_copies``, with all their columns.

    Rows with a null ``doc_id`` stay, and so do repeated rows of a kept ``doc_id``.
    """
    dropped = near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return rows.join(dropped, "id", "left_anti").select("row.*")
