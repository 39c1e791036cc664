"""Pack documents into as few training sequences as possible.

Lengths are whole numbers up to the capacity of a sequence, so the counts of
documents by length describe the whole packing problem, however many documents
there are. The plan is made on those counts:

1. Martello-Toth reduction. A set of documents with a document d dominates when
   no other set with d can use a sequence better. Such sets are fixed for good:
   a document that nothing fits beside, the longest document that fits beside d
   if it fills the sequence or if no second one could join it, and the longest
   one if it is at least as long as every pair that fits.
2. Best fit for the rest, longest first: each goes to the fullest sequence that
   still has room.

Spark then numbers the documents of each length and puts each where the plan says.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.ranks import ranked
from lakeprep.llm.tasks import ship_code
from lakeprep.llm.tokens import END_ID, encoder
from lakeprep.session import shared_root

CAPACITY = 2048
#: Runs of equal lengths in a sequence, as (length, times).
Pattern = tuple[tuple[int, int], ...]


def fix_dominant(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Take dominating sets out of ``counts`` (documents by length) and return them with their number."""
    fixed: list[tuple[Pattern, int]] = []
    present = sorted(x for x, n in counts.items() if n)
    changed = True
    while changed:
        changed = False
        for long in present[::-1]:
            while counts[long]:
                partner = _dominant_partner(present, counts, long, capacity - long)
                if partner is None:
                    break
                if partner == 0:
                    times, pattern = counts[long], ((long, 1),)
                elif partner == long:
                    times, pattern = counts[long] // 2, ((long, 2),)
                else:
                    times, pattern = min(counts[long], counts[partner]), ((long, 1), (partner, 1))
                fixed.append((pattern, times))
                changed = True
                for length, each in pattern:
                    counts[length] -= times * each
                    if not counts[length]:
                        del present[bisect_left(present, length)]
    return fixed


def _dominant_partner(present: list[int], counts: dict[int, int], long: int, room: int) -> int | None:
    """The length that makes a dominating pair with ``long``, 0 if it is best alone, None if unknown."""

    def free(length: int) -> int:
        return counts[length] - (length == long)

    shortest = [x for x in present[:4] for _ in range(min(3, free(x)))][:3]
    if not shortest or shortest[0] > room:
        return 0
    at = bisect_left(present, room + 1) - 1
    longest = present[at] if free(present[at]) else present[at - 1]
    if longest == room or len(shortest) < 2 or shortest[0] + shortest[1] > room:
        return longest
    if len(shortest) == 3 and sum(shortest) <= room:
        return None  # three more could fit
    low, high, best_pair = 0, at, 0
    while low <= high:
        both = present[low] + present[high]
        if both > room or not free(present[high]) or (low == high and free(present[low]) < 2):
            high -= 1
        elif not free(present[low]):
            low += 1
        else:
            best_pair, low = max(best_pair, both), low + 1
    return longest if longest >= best_pair else None


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best fit, longest first, for all documents in ``counts``."""
    open_: dict[int, list[tuple[Pattern, int]]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: Pattern, times: int) -> None:
        if times:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append((pattern, times))

    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, times = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, pattern, times = capacity, (), left
            each = room // length
            full = min(times, left // each)
            put(room - each * length, (*pattern, (length, each)), full)
            left -= full * each
            times -= full
            if times and 0 < left < each:
                put(room - left * length, (*pattern, (length, left)), 1)
                left, times = 0, times - 1
            if pattern:
                put(room, pattern, times)
    return [x for group in open_.values() for x in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go.

    Rows of ``length, first, each, sequence, offset``, in order: from number
    ``first`` on, the documents of this length fill sequences from ``sequence``
    on, ``each`` of them in one, side by side from ``offset``.
    """
    counts = dict(counts)
    patterns = fix_dominant(counts, capacity) + best_fit(counts, capacity)
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, each in pattern:
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the documents with these lengths and numbers."""
    order = np.lexsort((rank, length))
    keys = np.rec.fromarrays([plan[:, 0], plan[:, 1]])
    asked = np.rec.fromarrays([length[order], rank[order]], dtype=keys.dtype)
    row = np.empty(len(length), np.int64)
    row[order] = np.searchsorted(keys, asked, side="right") - 1
    nth = rank - plan[row, 1]
    each = plan[row, 2]
    return plan[row, 3] + nth // each, plan[row, 4] + nth % each * length


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be short."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def encoded_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Encode each document, end it with id 0 and cut it: ``doc_id, piece, start, length, ids_crc32``.

    ``with_ids`` adds ``ids``, the piece's ids as little-endian 32-bit integers.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(tokenizer).encode(batch["text"]), strict=True):
                ids = np.append(ids, END_ID).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = ids[start : start + length].tobytes()
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), *([own] if with_ids else [])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(encode, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: the columns of ``encoded_pieces``,
    ``sequence_id`` and ``offset``, the piece's place there. Sequences have no
    gaps. A null or empty text is a document of one token, its end. Repeated rows
    are packed as separate documents. An empty table gives an empty result. Other
    columns are ignored.
    """
    shared_root(docs.sparkSession)
    ship_code(docs.sparkSession)
    pieces = encoded_pieces(docs, tokenizer, capacity, with_ids).checkpoint()
    # At most ``capacity`` rows, whatever the size of the corpus.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                where = place(plan, batch["length"].to_numpy(), batch["rank"].to_numpy())
                yield batch.drop(columns="rank").assign(sequence_id=where[0], offset=where[1]).astype(
                    {"doc_id": "Int64"}
                )

    numbered = ranked(pieces, ["length"], ["doc_id", "piece"]).select(*pieces.columns, "rank")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInPandas(put, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, ``sequence_id, ids``, from ``pack_documents(..., with_ids=True)``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids")
    )
