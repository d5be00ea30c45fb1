"""Pack tokenised documents into fixed-length training sequences with little padding.

Each document's tokens are cut into full windows and shorter pieces.  Pieces are spread over
windows by Karmarkar-Karp multiway differencing: partial partitions with the largest imbalance
are merged so that the heavy windows of one meet the light windows of the other.  That leaves
windows of nearly equal length; when the longest one exceeds the capacity, a window is added.

Every task packs the documents it reads, in blocks of bounded size.  Nothing is shuffled, so a
hot source or a group of copies costs no more than other rows.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reefscore.llm.arrays import chunks

BLOCK_PIECES = 1024
PIECE_TOKENS = 512
#: The vocabulary's split into units that merges never cross.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The vocabulary's own mark for the end of a text.  A text that holds it means this token.
MARK = {"<|endoftext|>": 50256}
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, by Karmarkar-Karp differencing into ``windows`` parts."""
    parts: dict[int, np.ndarray] = {}
    heap = []
    for item, size in enumerate(sizes.tolist()):
        parts[item] = np.zeros(windows, dtype=np.int64)
        parts[item][-1] = size
        heap.append((-size, item))
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = parts.pop(a) + parts.pop(b)[::-1]
        order = np.argsort(total, kind="stable")
        node = len(sizes) + len(merged)
        parts[node] = total[order]
        merged.append((a, b, order))
        heapq.heappush(heap, (int(parts[node][0] - parts[node][-1]), node))
    places = {heap[0][1]: np.arange(windows)} if heap else {}
    for node in range(len(merged) - 1, -1, -1):
        a, b, order = merged[node]
        slots = np.empty(windows, dtype=np.int64)
        slots[order] = places.pop(len(sizes) + node)
        places[a], places[b] = slots, slots[::-1]
    return np.array([places[item][-1] for item in range(len(sizes))], dtype=np.int64)


def fill_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each size, no window above ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = differencing(sizes, windows)
        if np.bincount(window, weights=sizes, minlength=1).max() <= capacity:
            break
        windows += 1
    order = np.argsort(window, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    sorted_windows = window[order]
    first = np.searchsorted(sorted_windows, sorted_windows)
    offset = np.empty(len(sizes), dtype=np.int64)
    offset[order] = before - before[first]
    return window, offset


def byte_pair_encoder(folder: str) -> Callable[[str], bytes]:
    """Token ids of a text as little-endian 32-bit numbers, by the vocabulary in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=MARK)
    return lambda text: np.array(encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()


def pack(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Pack ``docs`` (doc_id: integer, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its place in the document (``start``, ``length``) and in its
    sequence (``sequence_id``, ``offset``), the checksum of its ids and the document's token
    count.  ``with_ids`` adds the token ids themselves.  ``end_id`` closes every document, so a
    null or empty text gives one piece of one token.  Repeated rows are packed each on its own,
    an empty table gives no rows, and other columns are ignored.  ``tokenizer_dir`` holds the
    vocabulary on every executor and defaults to ``TOKENIZER_DIR`` there.
    """
    ids_type = [("ids", pa.list_(pa.int32()))] if with_ids else []
    fields = [(name.split()[0], pa.int64()) for name in SCHEMA.split(", ")]
    schema = pa.schema(fields + ids_type)

    def pieces(doc_id: int, ids: bytes) -> Iterator[tuple]:
        tokens = len(ids) // 4
        full = tokens // capacity * capacity
        cuts = [*range(0, full, capacity), *range(full, tokens, min(PIECE_TOKENS, capacity))]
        for start, end in zip(cuts, [*cuts[1:], tokens]):
            part = ids[4 * start : 4 * end]
            row = (doc_id, start, end - start, zlib.crc32(part), tokens)
            yield (*row, np.frombuffer(part, dtype="<i4")) if with_ids else row

    def placed(rows: list[tuple], sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
        columns = list(zip(*rows))
        columns[5:5] = [sequence, offset]
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        end = np.array([end_id], dtype="<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        short: list[tuple] = []
        full: list[tuple] = []

        def flush(rows: list[tuple], spread: bool) -> pa.RecordBatch:
            nonlocal next_id
            sizes = np.array([row[2] for row in rows], dtype=np.int64)
            window, offset = fill_windows(sizes, capacity) if spread else (np.arange(len(rows)), 0 * sizes)
            batch = placed(rows, next_id + window, offset)
            next_id += int(window.max()) + 1
            rows.clear()
            return batch

        for rows, _, _ in chunks(batches):
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                for piece in pieces(doc_id, encode(text or "") + end):
                    (full if piece[2] == capacity else short).append(piece)
                if len(short) >= BLOCK_PIECES:
                    yield flush(short, True)
                if len(full) >= BLOCK_PIECES:
                    yield flush(full, False)
        if short:
            yield flush(short, True)
        if full:
            yield flush(full, False)

    out = SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(packed, out)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"))
