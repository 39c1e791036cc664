"""Drop lines that many documents repeat.

Lines are counted in batches of documents, as they would arrive. The counts live
in levelled runs: each batch adds a run of level 0, sorted by line, and as soon as
a level has ``FAN_IN`` runs they are merged into one run of the next level. Lines
that have reached the threshold leave the runs for the table of common lines, and
a new batch is anti-joined with that table before it is added, so a line is
stored no more once it is known to be common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.tasks import ship_code
from lakeprep.session import work_path

FAN_IN = 2
BATCHES = 4
_BLANK = b" \t\n\x0b\x0c\r"


def line_hashes(text: str | None) -> list[bytes | None]:
    """128-bit hashes of a text's lines without outer ASCII white space and with A-Z in lower case.

    A line that is blank has no hash. A null text is one empty line.
    """
    keys = (line.strip(_BLANK) for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"))
    return [hashlib.md5(key, usedforsecurity=False).digest() if key else None for key in keys]


class LineRuns:
    """Levelled runs of ``line, n_docs`` in a folder, and the lines found in ``threshold`` documents or more."""

    def __init__(self, spark: SparkSession, folder: str, threshold: int):
        self.spark, self.folder, self.threshold = spark, folder, threshold
        self.levels: list[list[str]] = [[]]
        self.settled: list[str] = []
        self.written = 0

    def _write(self, rows: DataFrame, kind: str) -> str:
        self.written += 1
        path = f"{self.folder}/{kind}-{self.written:05d}"
        rows.sort("line").write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("line binary, n_docs long").parquet(*paths)

    def add(self, batch: DataFrame) -> None:
        """Add the counts of one more batch of documents."""
        if self.settled:
            batch = batch.join(self._read(self.settled), "line", "left_anti")
        self.levels[0].append(self._write(batch, "run-0"))
        level = 0
        while len(self.levels[level]) >= FAN_IN:
            merged = self._merged(self.levels[level]).checkpoint()
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.settled.append(self._write(merged.where(F.col("n_docs") >= self.threshold), "common"))
            self.levels[level].append(self._write(merged.where(F.col("n_docs") < self.threshold), f"run-{level}"))

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """All lines that reached the threshold so far, each once."""
        left = [path for level in self.levels for path in level]
        found = self._merged(left).where(F.col("n_docs") >= self.threshold).select("line") if left else None
        known = self._read(self.settled).select("line") if self.settled else None
        if found is None or known is None:
            return found if known is None else known
        return known.union(found).distinct()


def _without(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
    rows = []
    for text, drop in zip(texts, common, strict=True):
        lines = (text or "").split("\n")
        if drop is None:
            rows.append((text or "", len(lines), 0))
            continue
        drop = {bytes(x) for x in drop}
        kept = [line for line, key in zip(lines, line_hashes(text), strict=True) if key not in drop]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, threshold: int = 10) -> DataFrame:
    """Remove every line whose text occurs in ``threshold`` documents or more, wherever it stands.

    Lines are compared without outer ASCII white space and without regard to the
    case of A-Z; blank lines always stay. Returns ``doc, cleaned``: the row as a
    struct of all its columns, and a struct of the remaining ``text``, ``n_lines``
    before and ``n_dropped``. A null text counts as one empty line and becomes
    empty. Repeated rows count as separate documents. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    ship_code(spark)

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, key)
                for doc, text in zip(batch["doc"], batch["text"], strict=True)
                for key in set(line_hashes(text)) - {None}
            ]
            yield pd.DataFrame(rows, columns=["doc", "line"])

    # A hash stands for the id: it is never null, and rows that share it only share common lines.
    doc = F.xxhash64("doc_id")
    found = docs.select(doc.alias("doc"), "text").mapInPandas(lines, "doc long, line binary").checkpoint()
    folder = work_path(spark, "line-runs")
    counts = f"{folder}/batches"
    (
        found.groupBy(F.pmod("doc", F.lit(BATCHES)).alias("batch"), "line")
        .agg(F.count("*").alias("n_docs"))
        .write.partitionBy("batch")
        .parquet(counts)
    )
    runs = LineRuns(spark, folder, threshold)
    batches = spark.read.schema("line binary, n_docs long, batch int").parquet(counts)
    for batch in range(BATCHES):
        runs.add(batches.where(F.col("batch") == batch).select("line", "n_docs"))
    without = F.pandas_udf(_without, "text string, n_lines long, n_dropped long")
    drops = found.join(runs.common(), "line").groupBy("doc").agg(F.collect_set("line").alias("common"))
    return (
        docs.select(F.struct("*").alias("row"), doc.alias("doc"))
        .join(drops, "doc", "left")
        .select(F.col("row").alias("doc"), without("row.text", "common").alias("cleaned"))
    )
