"""Filter interactions, whitening and benchmark passages against brute force, on rows made up here."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprep.llm import contamination, filter_audit, whitening

#: ``n``, ``part``, ``first``, ``row`` and ``words`` clash with names that operators use.
DOCS = "doc_id long, text string, source string, n int, part string, first int, row int, words int"


def documents(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 2, 3, 4) for row in rows], DOCS)


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def removed_by_hand(rows, labels):
    """Counts by (part, order, step, kind), running every order over every document."""
    smallest: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    counts: Counter = Counter()
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and smallest[text] < doc_id,
        }
        quality, toxic = labels.get(doc_id, (None, None))
        for order in map("".join, permutations("ABCDE")):
            first = next((f for f in order if fails[f]), None)
            for step, f in enumerate(order, 1):
                at = (source or "", order, step)
                gone = first is not None and order.index(first) + 1 < step
                counts[*at, "kept"] += not gone and not fails[f]
                counts[*at, "removed"] += f == first
                counts[*at, "redundant"] += gone and fails[f]
                counts[*at, "unique_fails"] += fails[f] and sum(fails.values()) == 1
                counts[*at, "good_lost"] += f == first and quality == 1
                counts[*at, "toxic_lost"] += f == first and toxic == 1
                counts[source or "", f, "shapley"] += f == first
    return counts


def test_filter_orders_match_a_run_of_each(spark):
    long = prose(1, 300, 4000)
    rows = [(i, prose(i, 150 + 10 * i, 90 * i + 50), f"s{i % 2}") for i in range(12)]
    rows += [(20, long, "s0"), (21, long, "s1"), (19, long, "s1"), (21, long, "s1"), (None, long, "s0")]
    rows += [(30, None, None), (31, "", ""), (32, long.upper(), "s0"), (33, f"{long} 5%", "s0"), (34, " \n\t", None)]
    labels = {0: (1, 0), 5: (0, 1), 20: (1, 1), 21: (1, None), 30: (None, 1), 99: (1, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(documents(spark, rows), table).collect()
    expected = removed_by_hand(rows, labels)
    assert len(found) == 600 * 3
    for row in found:
        at = (row.part, row.filter_order, row.step)
        for kind in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert row[kind] == expected[*at, kind], (at, kind)
        assert row.shapley == expected[row.part, row.filter_order[row.step - 1], "shapley"]
    assert filter_audit.filter_interactions(documents(spark, []), table).count() == 0


def test_wide_counters_hold_billions():
    outcomes = filter_audit.Outcomes("ABC")
    removed, fails, alone, n = outcomes.read(3_000_000_000 * outcomes.of_mask[0b001] + 4_000_000_000 * outcomes.of_mask[0b011])
    assert n == 7_000_000_000 and fails.tolist() == [7_000_000_000, 4_000_000_000, 0]
    assert alone.tolist() == [3_000_000_000, 0, 0]
    assert removed[outcomes.orders.index("BCA")].tolist() == [4_000_000_000, 0, 3_000_000_000]


@pytest.mark.parametrize("kind", ["plain", "equal values", "untouched directions"])
def test_rank_one_updates_equal_a_full_decomposition(kind):
    draw = np.random.default_rng(3)
    values = {"plain": np.arange(8.0) ** 3, "equal values": np.repeat([0.0, 1e6], 4)}.get(kind, np.arange(8.0))
    vectors = np.linalg.qr(draw.normal(size=(8, 8)))[0]
    row = vectors @ ([0, 2, 0, 0, 1e-30, 5, 0, 1] if kind == "untouched directions" else draw.normal(size=8))
    whole = vectors * values @ vectors.T + np.outer(row, row)
    new, turned = whitening.rank_one_update(values, vectors, row)
    assert np.allclose(new, np.linalg.eigvalsh(whole), rtol=1e-13, atol=1e-13 * values.max())
    assert np.allclose(turned.T @ turned, np.eye(8), atol=1e-13)
    assert np.allclose(turned * new @ turned.T, whole, atol=1e-12 * values.max())


def test_whitening_equals_a_direct_one(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 10)) * np.linspace(1, 0.2, 10) + 0.5).tolist()
    vectors += [vectors[0], vectors[0]]
    odd = [None, [], [None] * 10, [float("nan")] * 10, [*vectors[1][:9], float("inf")], [0.5, 0.25], [0.5, 0.25]]
    table = spark.createDataFrame(
        [(i, x, 1, 2) for i, x in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, n int, x int"
    ).repartition(40)  # more tasks than are combined at once
    found = {row.row.vec_id: row for row in whitening.whiten(table, most=4).collect()}
    assert len(found) == len(vectors) + 2
    x = np.floor(1024 * np.array(vectors)).astype(int) + 100_000
    apart = len(x) * x - x.sum(0)
    centred = apart / len(x)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ basis[:, :-5:-1]) / np.sqrt(values[:-5:-1])
    own = np.array([[c.whitened for c in found[i].components] for i in range(len(x))])
    assert np.allclose(own * np.sign((own * expected).sum(0)), expected, atol=1e-9)
    assert [found[i].deviation for i in range(len(x))] == (apart**2).sum(1).tolist()
    assert np.allclose([c.explained for c in found[0].components], values[:-5:-1] / values.sum(), rtol=1e-9)
    assert found[0].n == len(x) and found[0].identity_error < 1e-9
    # Two equal vectors of another length have no variance.
    assert found[len(x) + 5].n == 2 and [c.whitened for c in found[len(x) + 5].components] == [None, None]
    assert whitening.whiten(table.where("vec_id < 0")).count() == 0


def test_passages_match_brute_force(spark):
    items = [(i, prose(100 + i, n, 30)) for i, n in enumerate([4, 10, 11, 40, 1, 25])]
    items += [(6, None), (7, "..."), (None, prose(200, 12, 30)), (5, "Über ÉCOLE x"), (8, "a a a a a a a a a a a a")]
    rows = [(i, prose(i, 60, 30), "s") for i in range(10)]
    rows += [(10 + i, f"{prose(i, 9)}\n{(text or '').upper()}, {prose(i, 3)}", None) for i, (_, text) in enumerate(items)]
    rows += [(30, None, None), (31, "", "s"), (32, "a " * 30, "s"), (33, "über École x", "s"), (33, "Über ÉCOLE X", "s")]
    rows += [(None, items[1][1], "s"), (34, f"{items[3][1]} " * 200, "s")]
    to_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(to_lower))

    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        for at in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(item)
    expected = []
    for doc_id, text, _ in rows:
        own, hit, held = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if (window := tuple(own[at : at + size])) in windows:
                    held |= windows[window] - {None}
                    hit.update(range(at, at + size))
        expected.append((doc_id, len(own), len(hit), sorted(held)))
    table = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, id int")
    docs = documents(spark, rows)
    found = []
    exact = F.filter("matches", lambda m: m["exact"])
    matched = contamination.find_passages(docs, table).withColumn("hit", contamination.words_covered(exact))
    for row in matched.collect():
        held = sorted({x for m in row.matches if m.exact for x in m["items"]})
        found.append((row.row.doc_id, row.n_words, row.hit, held))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert contamination.find_passages(documents(spark, []), table).count() == 0
    assert all(not row.matches for row in contamination.find_passages(docs, table.where("id = 0")).collect())


def test_shuffled_passages_are_found_by_proximity(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    moved = "beta alpha gamma delta zeta epsilon and eta theta iota kappa"
    apart = f"alpha beta gamma delta epsilon {prose(1, 30)} zeta eta theta iota kappa"
    docs = documents(spark, [(1, f"{prose(2, 20)} {moved} {prose(3, 20)}", "s"), (2, apart, "s"), (3, passage, "s")])
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = {row.row.doc_id: [m.exact for m in row.matches] for row in contamination.find_passages(docs, items).collect()}
    assert found == {1: [False], 2: [], 3: [True]}
