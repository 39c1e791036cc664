"""Turn a table of documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it left, and the folder of tables, and returns a DataFrame. All
but the last return documents with the columns they came with. ``run`` stores the
result of every stage before the next one starts, so no work is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import language, lines, mixing, near_copies, packing
from lakeprep.llm.tokens import default_tokenizer
from lakeprep.session import table_path, work_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that have no letters, null ones included, and texts that fit no single language.

    An empty table stays empty. If no document has a ``lang`` to learn from, none is identified and all go.
    """
    found = language.identify_languages(docs)
    return found.where((F.col("language.lang_pred") != language.UNKNOWN) & ~F.col("language.ambiguous")).select("doc.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out the lines that ten or more documents share.

    A document that would lose most of its text is a copy of others rather than one with repeated
    lines, so it stays as it is: the next stage keeps one of each group of copies. A null text becomes
    empty. Repeated rows count as documents of their own, and an empty table stays empty.
    """
    cleaned = lines.drop_common_lines(docs, threshold=10)
    before = F.coalesce("doc.text", F.lit(""))
    text = F.when(2 * F.length("cleaned.text") < F.length(before), before).otherwise(F.col("cleaned.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cleaned.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, that with the smallest ``doc_id``.

    Null, empty and blank texts are copies of equal ones only. Rows with a null ``doc_id`` stay, and so
    do repeated rows of a document that is kept. An empty table stays empty.
    """
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources get their shares of the words.

    A null source is one of its own. An empty table stays empty.
    """
    return mixing.mixed_documents(docs, weights=[1, 2, 3], cap=3)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens: a row for each piece of a document.

    A null text is an end token alone, and repeated rows are packed as often as they occur. An empty table
    gives an empty result.
    """
    return packing.pack_documents(docs, default_tokenizer(), capacity=2048)


STAGES = [
    ("language", identify_language),
    ("common lines", drop_common_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
