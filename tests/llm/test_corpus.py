"""Each corpus operator on small rows that the tests make up, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakeprep.llm import (
    fingerprints,
    language,
    lines,
    main_text,
    mixing,
    near_copies,
    packing,
    token_files,
    url_filter,
    vectors,
)
from lakeprep.llm.components import components, local_roots
from lakeprep.llm.tokens import Encoder, default_tokenizer
from lakeprep.session import work_path

#: ``size``, ``rank`` and ``copies`` clash with names that operators use.
SCHEMA = "doc_id long, text string, lang string, source string, size int, rank int, copies string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source)."""
    return spark.createDataFrame([(*row, 1, 2, "x") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and long texts, and a null id."""
    rows = [(i, words(i, 20 + 7 * i), "aa", f"s{i % 3}") for i in range(30)]
    rows += [(30, None, None, None), (31, "", "aa", "s0"), (32, " \n\t", None, ""), (33, words(99, 9000), "aa", "s1")]
    rows += [(34, words(3, 41), "aa", "s2"), (34, words(3, 41), "aa", "s2"), (None, "no id", "aa", "s1")]
    return documents(spark, rows).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_mix_meets_targets_with_whole_copies(odd, empty):
    rows = mixing.mix_sources(odd).collect()
    assert len(rows) == odd.count()
    assert all(0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"] for r in rows)
    sources = {r["source"]: r for r in rows}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(sum(r["size"] for r in rows))
    for name, one in sources.items():
        own = [r for r in rows if r["source"] == name]
        assert one["source_size"] == sum(r["size"] for r in own)
        assert one["target"] <= 3 * one["source_size"]
        # Source s1 has one document that is longer than its target, so whole copies can't come closer.
        assert abs(sum(r["taken"] for r in own) - one["target"]) <= (4500 if name == "s1" else 20)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(odd).collect()))
    assert mixing.mix_sources(empty).count() == 0
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert mixed.count() == sum(r["copies"] for r in rows)


def test_packing_plans_are_gapless_and_tight():
    draw = random.Random(5)
    for _ in range(60):
        capacity = draw.choice([10, 23, 50])
        counts = {draw.randint(1, capacity): draw.randint(1, 9) for _ in range(draw.randint(1, 12))}
        length = np.repeat(list(counts), list(counts.values()))
        rank = np.concatenate([np.arange(n) for n in counts.values()])
        sequence, offset = packing.place(packing.plan_sequences(counts, capacity), length, rank)
        for one in range(sequence.max() + 1):
            end = 0
            for start, size in sorted(zip(offset[sequence == one], length[sequence == one], strict=True)):
                assert start == end
                end += size
            assert 0 < end <= capacity
        assert sequence.max() + 1 <= 11 / 9 * length.sum() / capacity * 1.9 + 1


def test_dominant_sets_leave_an_optimal_packing():
    counts = {7: 1, 6: 1, 4: 1, 3: 1}
    assert sorted(packing.fix_dominant(counts, 10)) == [(((6, 1), (4, 1)), 1), (((7, 1), (3, 1)), 1)]


def test_packed_documents_hold_all_tokens(odd, empty):
    encoder = Encoder(default_tokenizer())
    packed = packing.pack_documents(odd, default_tokenizer(), 2048, with_ids=True).checkpoint()
    pieces = {(r["doc_id"], r["piece"]): r for r in packed.collect()}
    for doc_id, text in odd.select("doc_id", "text").collect():
        ids = [*next(encoder.encode([text])).tolist(), 0]
        own = sorted((r for key, r in pieces.items() if key[0] == doc_id), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert all(r["length"] == 2048 for r in own[1:])
    sequences = packing.sequences(packed).collect()
    assert sum(len(r["ids"]) for r in sequences) == 4 * packed.agg({"length": "sum"}).first()[0]
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0


def test_encoder_equals_the_library():
    encoder = Encoder(default_tokenizer())
    texts = ["", None, " a", "a  b", "a\n b", "a\n\nb", "a\tb", "x<|endoftext|> y", "é ß c", "don't", "a b\n", words(1, 90)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.plain.encode(text or "", add_special_tokens=False).ids


def test_words_of_letters_need_no_search_for_pieces(monkeypatch):
    encoder = Encoder(default_tokenizer())
    letters = [c for c in map(chr, range(0x530)) if c.isalpha()]
    text = " ".join(["a", *letters, *(f"{a}{b}x" for a, b in zip(letters, letters[1:])), "a"])
    monkeypatch.setattr(encoder, "_learn_others", lambda words: None if not words else pytest.fail(f"searched: {words[:5]}"))
    assert next(encoder.encode([text])).tolist() == encoder.plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd, empty):
    encoder, start = Encoder(default_tokenizer()), 0
    path = work_path(spark, "test-tokens")
    token_files.write_token_files(odd, path, default_tokenizer())
    found = token_files.read_token_files(spark, path).sort("start").collect()
    rows = sorted(odd.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0]))
    for (doc_id, text), row in zip(rows, found, strict=True):
        ids = np.append(next(encoder.encode([text])), 0).astype("<u4")
        assert (row["doc_id"], row["start"], bytes(row["ids"])) == (doc_id, start, ids.tobytes())
        start += len(ids)
    path = work_path(spark, "test-tokens")
    token_files.write_token_files(empty, path, default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0


def test_ids_of_any_width_survive_encoding():
    ids = np.random.default_rng(1).integers(0, 2**32, 70_000, np.uint32)
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_languages_are_told_apart_in_held_out_texts(spark, empty):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    draw = random.Random(2)
    rows = []
    for i in range(240):
        lang = draw.choice(list(letters))
        text = " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(30))
        rows.append((i, text, lang, "s"))
    rows += [(900, None, "aa", "s"), (901, "12 + 3", "bb", "s"), (902, "", None, "s")]
    found = language.identify_languages(documents(spark, rows)).select("doc.*", "held_out", "language.*").collect()
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1
    tested = [r for r in found if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in tested) >= 0.95 * len(tested) > 0
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 900} == {"und"}
    assert language.identify_languages(empty).count() == 0


def test_codewords_differ_in_several_bits():
    for n in (2, 4, 6, 7, 30):
        codes = language.codewords(n)
        apart = (codes[:, None] != codes[None]).sum(2)[~np.eye(n, dtype=bool)]
        assert apart.min() >= (1 if n == 2 else 2)


def test_common_lines_go_everywhere(spark, empty):
    rows = [(i, f"Line {i}\n  SAME line \n\nrare {i % 6}", "aa", "s") for i in range(12)]
    rows += [(50, "same LINE", "aa", "s"), (51, None, None, None), (None, "x\nsame line", "aa", "s")]
    found = lines.drop_common_lines(documents(spark, rows), threshold=10).select("doc.doc_id", "cleaned.*")
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()}
    assert got[3] == ("Line 3\n\nrare 3", 4, 1)
    assert (got[50], got[51], got[None]) == (("", 1, 1), ("", 1, 0), ("x", 2, 1))
    assert lines.drop_common_lines(empty).count() == 0


def test_near_copies_match_brute_force(spark, odd, empty):
    rows = []
    for i in range(40):
        base = words(i, 120).split()
        rows.append((3 * i, " ".join(base), "aa", "s"))
        for k, changes in ((1, i % 6), (2, i % 9)):
            for c in range(changes):
                base[(17 * c + i) % 120] = f"new{c}"
            rows.append((3 * i + k, " ".join(base), "aa", "s"))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (text.split() for _, text, *_ in rows)]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    expected = local_roots(len(rows), *map(list, zip(*pairs, strict=True)))
    found = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(documents(spark, rows)).collect()}
    assert [found[i] for i in range(len(rows))] == expected
    answers = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(odd).collect()}
    assert (answers[31], answers[30], answers[32], answers[34]) == (30, 30, 32, 3) or answers[34] == 34
    assert near_copies.near_copies(empty).count() == 0
    assert near_copies.without_near_copies(odd).columns == odd.columns


def test_near_copies_may_repeat_a_passage_more_often(spark):
    rows = []
    for i in range(12):
        passage, rest = words(1000 + i, 5).split(), words(2000 + i, 195)
        for k, times in enumerate((1, 40)):
            rows.append((2 * i + k, " ".join([*passage * times, *passage[:4], rest]), "aa", "s"))
    found = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(documents(spark, rows)).collect()}
    assert found == {i: i - i % 2 for i in range(24)}


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 30)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 30: 30, 40: 30}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + draw.normal(size=16) * 0.15).tolist(), i % 2) for i in range(400)]
    rows += [(400, rows[0][1], 0), (401, None, 0), (402, [0.0] * 16, 0), (403, [float("nan")] * 16, 0), (404, rows[0][1], None)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r["vec_id"]: r for r in found.collect()}
    unit = np.array([v for _, v, _ in rows[:401]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for *_, x in rows[:401]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(401, dtype=bool)
    assert near.sum() > 400
    assert [found[i]["n_links"] for i in range(401)] == near.sum(1).tolist()
    assert [found[i]["component_id"] for i in range(401)] == local_roots(401, *(x.tolist() for x in np.nonzero(near)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(401, 405))


def test_lookups_without_links_are_audited_by_their_nearest_neighbours():
    draw = np.random.default_rng(4)
    unit = draw.normal(size=(1700, 64)).astype(np.float32)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    graph, queries = vectors.SmallWorld(unit[:1500]), unit[1500:]
    cosine = queries @ graph.vectors.T
    assert cosine.max() < 0.93
    beam = vectors.audited_beam(graph, queries, 0.93)
    tenth = np.sort(cosine, axis=1)[:, -10] - 1e-6
    found = [len(graph.within(q, least, beam)) for q, least in zip(queries, tenth, strict=True)]
    assert np.mean(found) >= 0.98 * 10


def test_vectors_are_linked_across_shards(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 100)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(150, 16))
    rows = [(i, (centres[i % 150] + draw.normal(size=16) * 0.15).tolist(), 0) for i in range(450)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r["vec_id"]: r["n_links"] for r in found.collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & ~np.eye(450, dtype=bool)
    assert near.sum() > 200
    assert [found[i] for i in range(450)] == near.sum(1).tolist()


def test_links_count_for_both_ends_if_one_finds_them(monkeypatch):
    within = vectors.SmallWorld.within

    def later_ones(graph, query, least, beam):
        found = within(graph, query, least, beam)
        return found[found >= np.argmax(graph.vectors @ query)]

    monkeypatch.setattr(vectors.SmallWorld, "within", later_ones)
    rows = [[1.0, 0.0], [1.0, 0.1], [1.0, 0.2], [0.0, 1.0]]
    group = pd.DataFrame({"id": range(4), "copies": [1, 2, 1, 1], "vector": rows, "indexed": True, "asks": True})
    assert vectors._search(group)["n"].tolist() == [3, 2, 3, 0]


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    page = """<html><head><title>T</title></head><body><div id="cookie-notice"><p>We use cookies, many of them.</p></div>
    <header><h1>Site</h1></header><ul class=menu><li>a<li>b</ul><main><section><h2>Title &amp; more</h2>
    <p>First   paragraph of the <a href="x>y">article</a> text, long.<p>Second one<br>here.</section>
    <section><p>A section of its own, it is.</p></section><div class="comments"><p>I like it very much.</p></div></main>
    <script>var t = "</p>";</script><form><p>Your mail</p></form><footer>c</footer>"""
    article = "Title & more\nFirst paragraph of the article text, long.\nSecond one here.\nA section of its own, it is."
    rows = [(1, page), (2, None), (3, ""), (4, "<script>x"), (5, "plain")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert {r["page"]["page_id"]: r["text"] for r in found.collect()} == {1: article, 2: "", 3: "", 4: "", 5: "plain"}


def test_main_text_keeps_short_blocks_beside_the_longest_part():
    long = "".join(f"<p>{words(i, 80)}</p>" for i in range(5))
    short = "<section><p>A short one.</p><p>And one more.</p></section>"
    links = "<ul><li><a href=x>Another page</a></li></ul>"
    lines = ["The headline", *(words(i, 80) for i in range(5)), "A short one.", "And one more."]
    for tag in ("article", "main", "div"):
        for title in ("The headline", "<a href=y>The headline</a>"):
            page = f"<body><{tag}><h1>{title}</h1><div>{long}</div>{short}{links}</{tag}><div><p>Elsewhere</p></div></body>"
            assert main_text.main_text(page).split("\n") == lines


def test_main_text_survives_wrappers_with_listed_names():
    long = "".join(f"<p>{words(i, 80)}</p>" for i in range(5))
    text = "\n".join(words(i, 80) for i in range(5))
    sidebar = "<div class=sidebar><p>About this site.</p></div>"
    for name in ("content with-sidebar", "content-sidebar-wrap"):
        assert main_text.main_text(f'<div class="{name}"><article>{long}</article>{sidebar}</div>') == text
        assert main_text.main_text(f'<div class="{name}"><div>{long}</div>{sidebar}</div>') == text
        # Made-up comments, longer than the article.
        comments = f"<div id=comments>{long}{long}</div>"
        page = f'<div class="{name}"><article><p>A short article.</p></article></div>{comments}'
        assert main_text.main_text(page) == "A short article."


def test_urls_follow_the_longest_rule_or_mined_ones(spark):
    rules = {"com/": "allow", "shop.com/en/": "block", "org/ads/": "block"}
    urls = [f"http://w{i}.com/news/{i}" for i in range(30)] + [f"http://w{i}.org/ads/{i}" for i in range(30)]
    odd = ["https://A.Shop.COM/en/1?x#y", "http://w.net/ads/7", "http://w.net/news/7", "http://shop.com", None, "x/y"]
    rows = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls + odd)], "page_id long, url string, rule string")
    found = {r["page"]["page_id"]: r for r in url_filter.judge_urls(rows, rules, support=0.05).collect()}
    got = [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in range(60, 66)]
    assert got[0] == ("a.shop.com", "/en/1", "shop.com/en/", "block")
    assert [x[2:] for x in got[1:3]] == [(None, "block"), (None, "allow")]
    assert got[3:] == [("shop.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert url_filter.judge_urls(rows.limit(0), rules).count() == 0


def plain_rules(judged: list[tuple[list[str], str]], support: float, confidence: float) -> set[tuple]:
    """All smallest rules, by counting every combination of tokens."""
    held, agreed = Counter(), Counter()
    for tokens, verdict in judged:
        for n in range(1, len(tokens) + 1):
            for some in combinations(sorted(tokens), n):
                held[some] += 1
                agreed[some, verdict] += 1
    sure = {k: n / held[k[0]] for k, n in agreed.items() if n >= support * len(judged) and n >= confidence * held[k[0]]}
    needless = {(a, v) for a, v in sure for b, w in sure if v == w and set(b) < set(a) and sure[b, v] >= sure[a, v]}
    return {(" ".join(some), verdict, round(c, 9)) for (some, verdict), c in sure.items() if (some, verdict) not in needless}


def test_mined_rules_equal_counted_ones(spark):
    draw = random.Random(6)
    judged = []
    for _ in range(300):
        tokens = [t for t in "abcdef" if draw.random() < 0.5] or ["a"]
        judged.append((tokens, "block" if ("b" in tokens and "c" in tokens) != (draw.random() < 0.1) else "allow"))
    rows = spark.createDataFrame(judged, "tokens array<string>, verdict string")
    found = {(r["rule"], r["verdict"], round(r["confidence"], 9)) for r in url_filter.mined_rules(rows, 0.05, 0.8).collect()}
    assert found == plain_rules(judged, 0.05, 0.8) != set()


@pytest.mark.parametrize("missing", [0, 1])
def test_long_shared_paths_are_mined_as_one_item(spark, missing):
    """Forty parts that all pages of a site share, or all but one page each."""
    urls = []
    for i in range(400):
        parts = [f"part{chr(97 + k // 10)}{chr(97 + k % 10)}" for k in range(40) if not missing or i != k]
        urls.append(f"http://site.{'com' if i % 2 else 'org'}/{'good' if i % 2 else 'bad'}/{'/'.join(parts)}")
    urls += ["http://site.net/partaa/x", "http://site.net/bad", "http://site.net/good/partbb"]
    rows = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge_urls(rows, {"com/": "allow", "org/": "block"}).select("page.page_id", "mined", "verdict")
    found = {r[0]: r[1:] for r in found.collect()}
    assert [found[i] for i in (400, 401, 402)] == [(None, "allow"), ("host:org", "block"), ("host:com", "allow")]


def test_fingerprints_follow_edits(odd, empty):
    found = fingerprints.fingerprint_documents(odd).collect()
    rows = sorted(odd.select("doc_id", "text").collect(), key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    texts = [text or "" for _, text in rows]
    edited = {(i, fingerprints.edit(a, b)) for (i, _), a, b in zip(rows, texts, texts[1:] + texts[:1], strict=True)}
    hashes = sorted((i is None, i, hashlib.sha256(text.encode()).hexdigest()) for i, text in edited)
    assert sorted({(r["doc_id"] is None, r["doc_id"], r["edited_sha256"]) for r in found}) == hashes
    assert len(found) == len(rows)
    long = [r for r in found if r["n_chars"] > 500]
    assert all(0.2 < r["near_edited"] < 0.9 and r["near_next"] < 0.2 for r in long)
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_passages_keep_all_anchors_in_long_texts():
    passage = words(1, 60)
    own = fingerprints.anchors(passage)
    long = words(2, 9000)
    found = fingerprints.anchors(f"{long} {passage} {words(3, 9000)}")
    moved = found[np.isin(found["at"], own["at"] + len(long) + 1)]
    assert len(own) > 50
    assert set(own["hash"].tolist()) <= set(moved["hash"].tolist())
    assert fingerprints.likeness(found, found) == 1
    assert fingerprints.likeness(own, found) == 2 * len(own) / (len(own) + len(found))


def test_words_are_encoded_as_in_their_texts():
    """Made-up words with every kind of ending, and all that the small tables hold."""
    path = default_tokenizer()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = ["It's a dog's life, isn't it?", "naïve Ελλάδα, мир! 漢字。 ab1 1ab x_y a-b. end...\nNew (line) 'quoted' ÿ' don'", "a , b .", "it's' I'll'"]
    stored = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet", columns=["text"])
    texts += [t for t in stored["text"].to_pylist() if t]
    found = [ids.tolist() for ids in Encoder(path).encode(texts)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("part", ["<b>x", "<div>x", "<article>x", '<a href="', "<a>x</b>", "<p>x<hr>"])
def test_broken_pages_take_linear_time(part):
    def seconds(times: int) -> float:
        start = time.process_time()
        main_text.main_text(part * times)
        return time.process_time() - start

    assert seconds(80_000) < 40 * (seconds(8_000) + 0.01)
