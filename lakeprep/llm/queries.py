"""The corpus operators with production settings, each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import (
    contamination,
    filter_audit,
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
    whitening,
)
from lakeprep.llm.tokens import default_tokenizer
from lakeprep.session import table_path, work_path


#: Fixed verdicts on hosts and paths.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share the corpus among its sources by weights 1, 2, 3 in turn, at most 3 copies of a document."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), weights=[1, 2, 3], cap=3)


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer(), capacity=2048)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model learnt from three quarters of them."""
    return language.identify_languages(_table(spark, tables_dir, "documents")).select(
        "doc.doc_id", "held_out", "language.lang_pred", "language.score", "language.ambiguous"
    )


def drop_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share and describe what is left."""
    return lines.drop_common_lines(_table(spark, tables_dir, "documents"), threshold=10).select(
        "doc.doc_id", "cleaned.n_lines", "cleaned.n_dropped", F.sha2("cleaned.text", 256).alias("kept_sha256")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and show how an edit of its second half changes the fingerprint."""
    return fingerprints.fingerprint_documents(_table(spark, tables_dir, "documents"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document, by five-word shingles and a similarity of 0.8."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article of every page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages")).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars")
    )


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES).select(
        "page.page_id", "host", "path", "rule", "mined", "verdict"
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings of a label with a cosine of 0.93 or more and keep one of each component."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show for every order of five text filters what each step removes from each source."""
    return filter_audit.filter_interactions(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings: a row for each of the eight components with the largest variance."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"), most=8)
    return found.select("row.vec_id", "n", "deviation", "identity_error", F.posexplode("components")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show which documents hold ten words in a row of a benchmark item, and how many of their words that covers."""
    found = contamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    exact = F.filter("matches", lambda m: m["exact"])

    def items(matches: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(matches, lambda m: m["items"])))

    rows = found.select(
        "row.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        contamination.words_covered(exact).cast("long").alias("n_hit"),
        F.array_sort(F.transform(items(exact), lambda x: x.cast("string"))).alias("items"),
        F.size(items(F.col("matches"))).cast("long").alias("n_near_items"),
    )
    return rows.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_items",
    )
