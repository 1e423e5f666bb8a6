"""Token ids of a corpus in compact binary files.

Ids are stored in blocks by patched frame of reference: a block keeps its
smallest id and, for every id, the difference to it in as few bits as most of
the block needs.  That width is the one of a few percentiles that makes the
block smallest.  The high bits of the few larger differences follow as a list
of exceptions, which patch the block when it is read.  A file also has the
start of every block, so any range of its tokens can be read by itself.

A file, little-endian:

========================  ==================================================
4 x int64                 documents, tokens, blocks, bytes of a high part
int64 per document        ``doc_id``
int64 per document        number of tokens
int64 per block, plus 1   where the block starts, counted from the first one
uint32 per block          smallest id
uint8 per block           bits of a packed difference
uint8 per block           number of exceptions
bytes of the blocks       packed differences, places and high parts of the
                          exceptions
========================  ==================================================

Files are written and read through pyarrow's file systems, in the folder that
all executors share.  A file's name is new for every attempt of a task, and
only files of successful attempts come into the list of files, so a lost
executor leaves nothing wrong behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.packing import tokenizer_of
from tillflow.llm.tables import saved

BLOCK = 256
# Shares of a block, in hundredths, that the packed width may be chosen for.
PERCENTILES = (75, 90, 95, 98, 100)
# Widths whose groups of packed differences fill whole bytes.
WIDTHS = np.array([0, 2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 28, 32])
# Tokens after which a task begins a new file; a document stays in one file.
FILE_TOKENS = 8_000_000
# Blocks packed at once, and tokens read at once.
PACKED_BLOCKS = 4096
READ_TOKENS = 1_000_000
END = 2


def _per_word(width: int) -> int:
    """Differences that are packed into one 64-bit word."""
    return 4 if width <= 16 else 2


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of differences below 2**width as rows of bytes."""
    per = _per_word(width)
    groups = values.astype(np.uint64).reshape(len(values), BLOCK // per, per)
    words = groups[:, :, 0].copy()
    for k in range(1, per):
        words |= groups[:, :, k] << np.uint64(k * width)
    return words.astype("<u8").view(np.uint8).reshape(len(values), -1, 8)[:, :, : per * width // 8].reshape(len(values), -1)


def _unpacked(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_packed``."""
    per = _per_word(width)
    words = np.zeros((len(packed), BLOCK // per, 8), dtype=np.uint8)
    words[:, :, : per * width // 8] = packed.reshape(len(packed), BLOCK // per, -1)
    words = words.view("<u8")[:, :, 0]
    mask = np.uint64((1 << width) - 1)
    return np.stack([(words >> np.uint64(k * width)) & mask for k in range(per)], axis=2).reshape(len(packed), BLOCK)


def _widths(above: np.ndarray, high_bytes: int) -> np.ndarray:
    """The width of each block that makes it smallest."""
    ordered = np.sort(above, axis=1)
    sizes, widths = [], []
    for percentile in PERCENTILES:
        largest = ordered[:, BLOCK * percentile // 100 - 1].astype(np.float64)
        width = WIDTHS[np.searchsorted(WIDTHS, np.ceil(np.log2(largest + 1)))]
        exceptions = np.count_nonzero(above > ((1 << width) - 1)[:, None].astype("<u4"), axis=1)
        sizes.append(np.where(exceptions < BLOCK, BLOCK * width // 8 + exceptions * (1 + high_bytes), 1 << 30))
        widths.append(width)
    return np.choose(np.argmin(sizes, axis=0), widths)


def _rows(data: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A view of ``data`` and an index that together are the rows of ``size``
    bytes from the places ``begin`` on, to read or to assign."""
    return sliding_window_view(data, size, writeable=data.flags.writeable), begin


class Blocks(NamedTuple):
    """Neighbouring blocks as bytes, and what tells where their parts lie."""

    data: np.ndarray
    starts: np.ndarray
    least: np.ndarray
    width: np.ndarray
    exceptions: np.ndarray
    high_bytes: int

    def exception_places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every exception its block and where its place and its high part
        are stored."""
        n = self.exceptions.astype(np.int64)
        row = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        places = (self.starts[:-1] - self.starts[0] + BLOCK * self.width.astype(np.int64) // 8)[row]
        return row, places + nth, places + n[row] + nth * self.high_bytes


def _encoded(ids: np.ndarray, high_bytes: int) -> Blocks:
    """Encode rows of ``BLOCK`` ids."""
    least = ids.min(axis=1)
    above = ids - least[:, None]
    width = _widths(above, high_bytes)
    row, place = np.nonzero(above > ((1 << width) - 1)[:, None].astype("<u4"))
    exceptions = np.bincount(row, minlength=len(ids))
    starts = np.concatenate([[0], np.cumsum(BLOCK * width // 8 + exceptions * (1 + high_bytes))])
    out = Blocks(np.zeros(starts[-1], np.uint8), starts, least.astype("<u4"), width.astype(np.uint8), exceptions.astype(np.uint8), high_bytes)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        view, at = _rows(out.data, starts[of], BLOCK * w // 8)
        view[at] = _packed(above[of] & np.uint32((1 << w) - 1), w)
    if len(row):
        _, places, highs = out.exception_places()
        out.data[places] = place
        high = above[row, place].astype(np.uint64) >> width[row].astype(np.uint64)
        view, at = _rows(out.data, highs, high_bytes)
        view[at] = high.astype(f"<u{high_bytes}").view(np.uint8).reshape(-1, high_bytes)
    return out


def _decoded(blocks: Blocks) -> np.ndarray:
    out = np.zeros((len(blocks.least), BLOCK), dtype=np.uint64)
    begin = blocks.starts[:-1] - blocks.starts[0]
    for w in np.unique(blocks.width[blocks.width > 0]).tolist():
        of = np.flatnonzero(blocks.width == w)
        view, at = _rows(blocks.data, begin[of], BLOCK * w // 8)
        out[of] = _unpacked(view[at], w)
    row, places, highs = blocks.exception_places()
    if len(row):
        view, at = _rows(blocks.data, highs, blocks.high_bytes)
        high = view[at].view(f"<u{blocks.high_bytes}")[:, 0]
        out[row, blocks.data[places]] |= high.astype(np.uint64) << blocks.width[row].astype(np.uint64)
    return (out + blocks.least[:, None]).astype("<u4").ravel()


def write_file(files: FileSystem, path: str, doc_ids: list[int], tokens: list[np.ndarray]) -> None:
    """Write documents and their token ids to a file."""
    lengths = np.array([len(t) for t in tokens], dtype="<i8")
    n = int(lengths.sum())
    ids = np.empty(-(-n // BLOCK) * BLOCK, dtype="<u4")
    if n:
        np.concatenate(tokens, out=ids[:n])
        ids[n:] = ids[n - 1]
    high_bytes = 4 if n and int(ids.max()) >> 16 else 2
    rows = ids.reshape(-1, BLOCK)
    parts = [_encoded(rows[k : k + PACKED_BLOCKS], high_bytes) for k in range(0, len(rows), PACKED_BLOCKS)]
    sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(p.starts) for p in parts)])
    with files.open_output_stream(path) as out:
        out.write(np.array([len(tokens), n, len(rows), high_bytes], dtype="<i8").tobytes())
        out.write(np.array(doc_ids, dtype="<i8").tobytes())
        out.write(lengths.tobytes())
        out.write(np.cumsum(sizes).astype("<i8").tobytes())
        for column in ("least", "width", "exceptions", "data"):
            for part in parts:
                out.write(getattr(part, column).tobytes())


class TokenFile:
    """A file of token ids, open for reading."""

    def __init__(self, files: FileSystem, path: str) -> None:
        self.file = files.open_input_file(path)
        n_docs, self.n_tokens, n_blocks, self.high_bytes = self._column(4, "<i8").tolist()
        self.doc_ids = self._column(n_docs, "<i8")
        self.lengths = self._column(n_docs, "<i8")
        self.starts = self._column(n_blocks + 1, "<i8")
        self.least = self._column(n_blocks, "<u4")
        self.width = self._column(n_blocks, "u1")
        self.exceptions = self._column(n_blocks, "u1")
        self.first_block = self.file.tell()

    def _column(self, n: int, kind: str) -> np.ndarray:
        return np.frombuffer(self.file.read(n * np.dtype(kind).itemsize), dtype=kind)

    def tokens(self, begin: int, end: int) -> np.ndarray:
        """The ids from ``begin`` up to ``end``; only their blocks are read."""
        if begin >= end:
            return np.zeros(0, "<u4")
        a, b = begin // BLOCK, -(-end // BLOCK)
        self.file.seek(self.first_block + int(self.starts[a]))
        data = np.frombuffer(self.file.read(int(self.starts[b] - self.starts[a])), dtype=np.uint8)
        blocks = Blocks(data, self.starts[a : b + 1], self.least[a:b], self.width[a:b], self.exceptions[a:b], self.high_bytes)
        return _decoded(blocks)[begin - a * BLOCK : end - a * BLOCK]

    def close(self) -> None:
        self.file.close()


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END) -> DataFrame:
    """Write the token ids of all documents to files below ``folder``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The
    documents stand in ascending order of doc_id, each followed by ``end_id``;
    a null text is empty.  Rows that repeat a doc_id are documents of their
    own, in the order of their texts' hashes.  doc_id must not be null.

    Returns the list of files in order: (file, start, n_docs, n_tokens), where
    ``start`` counts the tokens of all files before.  No documents give no
    files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number = tokenizer_of(tokenizer_file), 0
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        doc_ids, tokens, held = [], [], 0

        def written() -> pa.RecordBatch:
            name = f"tokens-{TaskContext.get().partitionId():06d}-{number:06d}-{uuid.uuid4().hex}"
            write_file(files, f"{root}/{name}", doc_ids, tokens)
            row = {"file": name, "part": TaskContext.get().partitionId(), "number": number, "n_docs": len(tokens), "n_tokens": held}
            return pa.RecordBatch.from_pylist([row], schema=listed)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.encode(text.as_py() or "").copy()
                ids[-1] = end_id
                doc_ids.append(doc_id)
                tokens.append(ids)
                held += len(ids)
                if held >= FILE_TOKENS:
                    yield written()
                    doc_ids, tokens, held, number = [], [], 0, number + 1
        if tokens:
            yield written()

    listed = pa.schema([("file", pa.string()), ("part", pa.int64()), ("number", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    files = saved(ordered.mapInArrow(run, "file string, part bigint, number bigint, n_docs bigint, n_tokens bigint"), "token-files")
    # One row for each file of millions of tokens.
    before = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens")
    return files.select("file", before.alias("start"), "n_docs", "n_tokens")


def read_tokens(listed: DataFrame, folder: str) -> DataFrame:
    """Read the documents of the files that ``write_tokens`` lists.

    Returns (doc_id, start, n_tokens, ids): ``start`` counts the tokens of all
    documents before; ``ids`` are little-endian 32-bit integers, the end id
    included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(files, f"{root}/{name}")
                cut = np.concatenate([[0], np.cumsum(file.lengths)])
                first = 0
                while first < len(file.lengths):
                    last = max(first + 1, int(np.searchsorted(cut, cut[first] + READ_TOKENS, side="right")) - 1)
                    ids = file.tokens(int(cut[first]), int(cut[last]))
                    at = cut[first : last + 1] - cut[first]
                    columns = [
                        pa.array(file.doc_ids[first:last]),
                        pa.array(start + cut[first:last]),
                        pa.array(file.lengths[first:last]),
                        pa.array([ids[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                    first = last
                file.close()

    tasks = max(1, min(listed.count(), 10 * int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    dealt = listed.select("file", "start").repartition(tasks)
    return dealt.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
