"""Find benchmark passages in training documents with a positional inverted index.

Benchmark items are cut into windows of words. A window is looked up by its rarest
words: their postings (document and position) are moved back by the word's place in the
window, so both lists hold the start of the window wherever it occurs, and are
intersected. What is left is compared with the document's words: equal ones are an exact
match; if only all words of the window stand close together, it is a match by proximity.
Only words that are the rarest of some window are indexed, so the index stays far
smaller than the text. All steps are built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.session import work_path

WINDOW = 10
#: A match by proximity may start, and end, this many words from where the rarest word puts it.
SLACK = 5
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in the text's own case; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NO_WORD), "")


def lowered(word: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    ascii_only = F.octet_length(word) == F.length(word)
    other = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(word)).otherwise(other)


def windows_of(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``window, items``: each distinct window of ``item_id, text`` and the items that hold it.

    An item shorter than a window is one; an item without words has none.
    """
    words = F.transform(words_of(F.col("text")), lowered)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        items.select("item_id", words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def postings(docs: DataFrame) -> DataFrame:
    """``doc, at, term`` for every word of ``doc, text``: where it stands, and its hash."""
    return docs.select("doc", F.posexplode(words_of(F.col("text"))).alias("at", "word")).select(
        "doc", "at", F.xxhash64(lowered(F.col("word"))).alias("term")
    )


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, first, second``: the two rarest distinct words of each window, counted over all of ``docs``.

    Both are structs of ``n, term, at``; ``second`` is null if the window repeats one word. Windows with a
    word that no document has are left out.
    """
    placed = windows.select("id", F.posexplode("window").alias("at", "word")).select(
        "id", "at", F.xxhash64("word").alias("term")
    )
    counts = postings(docs).join(placed.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("n"))
    return (
        placed.groupBy("id", "term")
        .agg(F.min("at").alias("at"))
        .join(counts, "term", "left")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "term", "at"))).alias("rarest"), F.min(F.col("n").isNotNull()).alias("known"))
        .where("known")
        .select("id", F.get("rarest", F.lit(0)).alias("first"), F.get("rarest", F.lit(1)).alias("second"))
    )


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Written out and read again, so that its size is known when joins are planned."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def candidates(docs: DataFrame, windows: DataFrame, reach: int) -> DataFrame:
    """``doc, id, start``: where the two rarest words of a window stand within ``reach`` of their places in it."""
    rarest = _stored(rarest_words(windows, docs), "rarest-words")
    terms = rarest.select(F.explode(F.array("first.term", "second.term")).alias("term")).dropna().distinct()
    index = _stored(postings(docs).join(terms, "term"), "postings")

    def starts(word: str) -> DataFrame:
        own = rarest.select("id", F.col(f"{word}.term").alias("term"), F.col(f"{word}.at").alias("place"), "second")
        return index.join(own, "term").select("doc", "id", (F.col("at") - F.col("place")).alias("start"), "second")

    def cell(start: Column) -> Column:
        return F.floor(start / (8 * reach))

    start = F.col("start")
    first = starts("first").withColumn("cell", cell(start))
    # Cells are wide, so those within reach of a start are mostly one, and two at most.
    cells = F.array_distinct(F.array(cell(start - reach), cell(start + reach)))
    second = starts("second").select("doc", "id", start.alias("other"), F.explode(cells).alias("cell"))
    met = first.where("second IS NOT NULL").join(
        second.withColumnsRenamed({"doc": "doc2", "id": "id2", "cell": "cell2"}),
        F.expr(f"doc = doc2 AND id = id2 AND cell = cell2 AND abs(start - other) < {reach}"),
        "left_semi",
    )
    return met.union(first.where("second IS NULL")).select("doc", "id", "start")


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Find the windows of ``size`` words of all ``item_id, text`` in the documents.

    Returns ``row, n_words, matches``: each document as a struct of all its columns, its number
    of words, and an array of ``start, length, exact, items``: the first word of a match,
    from 0, its number of words and the items that hold the window. A match is ``exact`` if the
    words are the same in the same order, without regard to the case of A-Z. It is one by
    proximity if each word of the window stands at most ``slack`` words outside the place that
    the window's rarest word gives it.

    An item with fewer words than a window is one window. Null texts have no words. An item
    with a null ``item_id`` matches but is not listed. Repeated rows get the same answer. An empty table of
    documents gives an empty result; without items there are no matches.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(key.alias("doc"), "text")
    windows = _stored(windows_of(items, size).withColumn("id", F.xxhash64("window")), "windows")
    found = (
        candidates(texts, windows, size + slack)
        .join(windows, "id")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "window", "items")).alias("candidates"))
    )
    words = F.col("words")

    def cut(start: Column, end: Column) -> Column:
        start = F.greatest(start, F.lit(0))
        return F.transform(F.slice(words, start + 1, F.greatest(end - start, F.lit(0))), lowered)

    def judged(c: Column) -> Column:
        end = c["start"] + F.size(c["window"])
        around = cut(c["start"] - slack, end + slack)
        return F.struct(
            c["start"].alias("start"),
            F.size(c["window"]).alias("length"),
            ((c["start"] >= 0) & (cut(c["start"], end) == c["window"])).alias("exact"),
            (F.size(F.array_except(c["window"], around)) == 0).alias("near"),
            c["items"].alias("items"),
        )

    matches = F.filter(F.transform("candidates", judged), lambda m: m["exact"] | m["near"])
    return (
        docs.select(F.struct("*").alias("row"), key.alias("doc"))
        .join(_stored(found, "candidates"), "doc", "left")
        .select("row", words_of(F.col("row.text")).alias("words"), "candidates")
        .select("row", F.size("words").alias("n_words"), F.coalesce(matches, F.array()).alias("matches"))
    )


def words_covered(matches: Column) -> Column:
    """Number of words inside any of the matches."""
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))

    def further(done: Column, match: Column) -> Column:
        end = match["start"] + match["length"]
        new = F.greatest(end - F.greatest(match["start"], done["upto"]), F.lit(0))
        return F.struct((done["covered"] + new).alias("covered"), F.greatest(end, done["upto"]).alias("upto"))

    return F.aggregate(F.array_sort(matches), zero, further, lambda done: done["covered"])
