"""Store token ids in a compact binary format and read them back.

A token file is a Parquet file of blocks, so any store that Spark reaches can
hold it. A block has whole documents and five parts: the documents' ids and token
counts, ``by_rank`` (the block's token ids, most frequent first), ``control`` and
``data``. A token is written as its rank in ``by_rank``, in as many bytes as the
rank needs, so frequent tokens take one byte. ``control`` has two bits for each
token, its number of bytes less one, four tokens to a byte. Documents follow each
other in ascending ``doc_id`` through the blocks and files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.order import in_ranges
from lakeprep.llm.tasks import ship_code
from lakeprep.llm.tokens import END_ID, encoder

#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 500_000
#: Ids below this are counted in a table with a place for each; larger ones are sorted.
COUNTED = 1 << 20
BLOCKS = (
    "part int, start long, doc_ids array<long>, n_tokens array<long>, by_rank binary, control binary, data binary"
)
#: Bytes of each of the four tokens under a control byte.
_WIDTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``by_rank, control, data`` of an array of token ids."""
    if ids.max(initial=0) < COUNTED:
        counts = np.bincount(ids)
        tokens, places = np.arange(len(counts)), ids
    else:
        tokens, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.empty(len(counts), "<u4")
    ranks[order] = np.arange(len(order))
    ranks = ranks[places]
    width = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = width - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]]
    return tokens[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` token ids that ``encode_ids`` was given."""
    width = _WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(width) - width
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = padded[at].astype(np.uint32)
    for k in range(1, int(width.max(initial=0))):
        longer = np.flatnonzero(width > k)
        ranks[longer] |= padded[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(by_rank, "<u4")[ranks]


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode all texts, end each with id 0, and write token files to the new folder ``path``.

    A null or empty text is its end id alone. Documents with a null ``doc_id``
    come first. Repeated rows are written as often as they occur. An empty table
    gives files without blocks. Other columns are ignored.
    """

    names = [column.split()[0] for column in BLOCKS.split(", ")]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start, size = None, 0, 0
        doc_ids: list = []
        ids: list[np.ndarray] = []

        def block() -> pd.DataFrame:
            sizes = [len(x) for x in ids]
            return pd.DataFrame([(part, start, list(doc_ids), sizes, *encode_ids(np.concatenate(ids)))], columns=names)

        for batch in batches:
            found = encoder(tokenizer).encode(batch["text"])
            for own_part, doc_id, own in zip(batch["range"], batch["doc_id"].astype(object), found, strict=True):
                if ids and (own_part != part or size >= BLOCK_TOKENS):
                    yield block()
                    start, size = start + size, 0
                    doc_ids.clear()
                    ids.clear()
                if own_part != part:
                    part, start = own_part, 0
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(np.append(own, own.dtype.type(END_ID)))
                size += len(ids[-1])
        if ids:
            yield block()

    ship_code(docs.sparkSession)
    in_ranges(docs).mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``doc_id, start, ids`` for each document.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian
    32-bit integers.
    """
    ship_code(spark)
    files = spark.read.schema(BLOCKS).parquet(path)
    # One row for each file part.
    sizes = files.groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n")
    )
    first, before = {}, 0
    for row in sorted(sizes.collect()):
        first[row["part"]], before = before, before + row["n"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ends = np.cumsum(block.n_tokens)
                ids = decode_ids(block.by_rank, block.control, block.data, int(ends[-1]))
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(x) else int(x) for x in block.doc_ids], "Int64"),
                        "start": first[block.part] + block.start + ends - block.n_tokens,
                        "ids": [x.tobytes() for x in np.split(ids, ends[:-1])],
                    }
                )

    return files.mapInPandas(decode, "doc_id long, start long, ids binary")
