"""Packing token sequences by first-fit decreasing.

Documents are tokenised whole and cut into full sequences; what is left of
each document is placed by first-fit decreasing, run on its own in random
groups of documents.  A tournament tree over the bins' free space finds the
first bin with room in logarithmic time.  Sequences are padded to their
capacity unless their length is a power of two; at the end of a group, pieces
of the emptiest bins are cut to fill the others, so that padding all but
vanishes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 2048
# Tokens of the documents in a group.
GROUP_TOKENS = 4_000_000
GROUP_SEED = 7
# Words whose tokens a task remembers.
REMEMBERED_WORDS = 500_000
SEPARATOR = 1
_SEPARATOR = np.array([SEPARATOR], dtype="<u4").tobytes()


# Bytes as the letters that byte-level vocabularies write for them.
_PRINTED = {i: chr(i) for i in (*range(33, 127), *range(161, 173), *range(174, 256))}
_PRINTED |= {i: chr(256 + n) for n, i in enumerate(sorted(set(range(256)) - _PRINTED.keys()))}
_LETTERS = {i: "".join(_PRINTED[b] for b in chr(i).encode()) for i in range(192, 256)}
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
# A full stop or comma alone behind a word is a word of its own.
_STOP = re.compile(r"(?<=[^\W_])([.,]) ")


class WordTokenizer:
    """Token ids of texts for byte-level vocabularies that ignore white space
    and case.

    Such a vocabulary never joins what stands on two sides of a space, so
    each word is tokenised once and then remembered.
    """

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_file(file)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text and the separator behind it."""
        text = text.replace("\n", " ")
        latin = not _BEYOND_LATIN.search(text)
        if latin:  # elsewhere lower-casing may change how accents combine
            text = _STOP.sub(r" \1 ", text.lower())
        words = text.split(" ")
        new = {w for w in words if w not in self.known}
        if new:
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known.clear()
                new = set(words)
            plain = {w for w in new if latin and w.isalpha() and "\xaa" not in w and "\xb5" not in w and "\xba" not in w}
            for word in plain:
                pieces = self.tokenizer.model.tokenize(word if word.isascii() else word.translate(_LETTERS))
                self.known[word] = np.array([p.id for p in pieces], dtype="<u4").tobytes()
            rest = list(new - plain)
            for first in range(0, len(rest), 128):
                self._learn(rest[first : first + 128])
        return np.frombuffer(b"".join([*map(self.known.__getitem__, words), _SEPARATOR]), dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(coded.ids, dtype="<u4")
        begin = np.cumsum([0, *(len(w) + 1 for w in words)])
        cut = np.searchsorted(np.array([o[0] for o in coded.offsets], dtype=np.int64), begin)
        for word, a, b in zip(words, cut, cut[1:]):
            self.known[word] = ids[a:b].tobytes()


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer_of(file: str) -> WordTokenizer:
    """The tokenizer of this Python process, with the words it remembers."""
    if file not in _TOKENIZERS:
        _TOKENIZERS[file] = WordTokenizer(file)
    return _TOKENIZERS[file]


class FirstFit:
    """Free space of bins under a tournament tree: each node knows the most
    room below it."""

    def __init__(self, capacity: int, bins: int) -> None:
        self.leaves = 1 << max(0, (bins - 1).bit_length())
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Put ``length`` into the first bin with room and return the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bin_ = node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins with the positions of the lengths they hold."""
    tree, bins = FirstFit(capacity, max(1, len(lengths))), []
    for i in np.argsort(-lengths, kind="stable"):
        at = tree.place(int(lengths[i]))
        if at == len(bins):
            bins.append([])
        bins[at].append(int(i))
    return bins


def powers_of_two(length: int) -> list[int]:
    """The powers of two that sum up to ``length``, largest first."""
    return [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]


def pack(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (item, start, length), nearly without padding.

    First-fit decreasing fills the bins.  Bins below capacity then take pieces
    cut from the emptiest bins, and what is left over at the end becomes
    sequences whose lengths are powers of two.
    """
    bins = [[(i, 0, int(lengths[i])) for i in b] for b in first_fit_decreasing(lengths, capacity)]
    used = [sum(n for _, _, n in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda b: (-used[b], b))
    full, spare = 0, len(order) - 1
    while full < spare:
        gap = capacity - used[order[full]]
        if gap == 0:
            full += 1
            continue
        donor = bins[order[spare]]
        item, start, n = donor.pop()
        moved = min(gap, n)
        bins[order[full]].append((item, start + n - moved, moved))
        if moved < n:
            donor.append((item, start, n - moved))
        used[order[full]] += moved
        used[order[spare]] -= moved
        spare -= not donor
    out = [bins[b] for b in order[:full]]
    if order and full == spare:
        rest = bins[order[full]]
        sizes = [capacity] if used[order[full]] == capacity else powers_of_two(used[order[full]])
        for size in sizes:
            out.append([])
            while size:
                item, start, n = rest.pop(0)
                taken = min(size, n)
                out[-1].append((item, start, taken))
                if taken < n:
                    rest.insert(0, (item, start + taken, n - taken))
                size -= taken
    return out


def _packed(held: list[tuple[int, np.ndarray]], capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of a group of (doc_id, ids), and the number of sequences."""
    whole, rest = [], []
    for i, (_, ids) in enumerate(held):
        full = len(ids) // capacity * capacity
        whole += [[(i, start, capacity)] for start in range(0, full, capacity)]
        if full < len(ids):
            rest.append((i, full, len(ids) - full))
    packed = pack(np.array([n for _, _, n in rest], dtype=np.int64), capacity)
    sequences = whole + [[(rest[i][0], rest[i][1] + start, n) for i, start, n in b] for b in packed]
    # Long documents would come first otherwise.
    sequences = [sequences[k] for k in np.random.default_rng(GROUP_SEED).permutation(len(sequences))]
    rows = [
        (held[i][0], start, n, len(held[i][1]), first_sequence + k, at, held[i][1][start : start + n].tobytes())
        for k, pieces in enumerate(sequences)
        for (i, start, n), at in zip(pieces, np.cumsum([0, *(n for _, _, n in pieces)]).tolist())
    ]
    columns = list(zip(*rows))
    types = [pa.int64()] * 6 + [pa.binary()]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names), len(sequences)


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, order: list[str] | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Every
    document gets the separator behind its last token; a null text is empty.
    Returns one row per piece: (doc_id, start, length, doc_tokens,
    sequence_id, offset, ids).  ``start`` counts the document's tokens before
    the piece, ``offset`` the sequence's; ``ids`` are little-endian 32-bit
    integers.  Rows that repeat a doc_id are documents of their own.

    Groups are random by default.  With ``order``, columns that put ``docs``
    into a random order already, neighbours make a group and ``sequence_id``
    grows along that order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, held, tokens = tokenizer_of(tokenizer_file), [], 0
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                held.append((doc_id, tokenizer.encode(text.as_py() or "")))
                tokens += len(held[-1][1])
                if tokens >= GROUP_TOKENS:
                    packed, n = _packed(held, capacity, sequence)
                    yield packed
                    held, tokens, sequence = [], 0, sequence + n
        if held:
            yield _packed(held, capacity, sequence)[0]

    # Dealing by a hash makes the groups random.  Each task packs its documents
    # in groups as they come, so they are sorted: a task that runs again has to
    # pack the same groups.
    tie = F.xxhash64("text")
    if order:
        dealt = docs.repartitionByRange(*order).sortWithinPartitions(*order, "doc_id", tie)
    else:
        dealt = docs.repartition(F.xxhash64("doc_id", F.lit(GROUP_SEED))).sortWithinPartitions("doc_id", tie)
    return dealt.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    )
