"""The corpus pipeline, stage by stage, on documents that the tests make up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lakeprep.session import work_path

#: Two made-up languages, told apart by their syllables, and a column whose name operators might use themselves.
SYLLABLES = {"aa": ["ba", "do", "gi", "mu"], "bb": ["xer", "quil", "zwo", "vyt"]}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _dropped int"


def prose(seed: int, n: int, lang: str = "aa") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def stored(spark):
    """All results of the stages by name, from a table with twelve copies of an article and odd rows."""
    article = "\n".join(prose(i, 40) for i in range(5))
    rows = [(i, article, "aa", "s0") for i in range(12)]
    rows += [(20 + i, f"{prose(50 + i, 60, 'ab'[i % 2] * 2)}\nAll rights reserved ba", "ab"[i % 2] * 2, f"s{i % 3}") for i in range(30)]
    rows += [(60, None, None, None), (61, "", "aa", "s1"), (62, "12345 ...", "aa", "s1"), (63, "bado gimu", "aa", "s2")]
    rows += [(64, prose(99, 90), "aa", None), (64, prose(99, 90), "aa", None), (None, prose(98, 30), "aa", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 7) for r in rows], SCHEMA)
    found = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        found[name] = docs
    return article, found


def test_one_of_many_copies_survives(stored):
    article, found = stored
    assert [r.doc_id for r in found["near copies"].where(found["near copies"]["text"] == article).collect()] == [0]
    assert found["packing"].where("doc_id BETWEEN 1 AND 11").count() == 0


def test_stages_keep_columns_and_clean_documents(stored):
    _, found = stored
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert found[name].columns == found["documents"].columns, name
    ids = {r.doc_id for r in found["near copies"].collect()}
    assert {*range(20, 50), 63, 64, None} <= ids
    assert not ids & {60, 61, 62}  # no letters, so no language
    assert found["common lines"].where("text LIKE '%rights reserved%'").count() == 0


def test_empty_table(spark):
    folder = work_path(spark, "no-documents")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
