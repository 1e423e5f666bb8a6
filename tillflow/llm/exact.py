"""Exact duplicates through an extendible-hash index on shared files.

Every distinct text is an entry under a 64-bit key.  A directory of key
prefixes says which bucket holds a key: it starts with one bucket and doubles
until no bucket is overfull.  The buckets are files in the cluster's shared
folder, each written by the one task that owns its key range.  Texts that
collide in the key form a chain and are told apart by their bytes.
Everything runs on native DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import saved

# Entries that a bucket holds before it is split.
BUCKET_ENTRIES = 200_000
# Bits of a key that a directory can use at most.
MOST_BITS = 24


def directory(counts: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """Bucket of every cell, from the entries per cell of ``bits`` key bits.

    An overfull bucket is split on its next bit; the directory doubles with
    the deepest bucket.  A bucket's number is its prefix below a leading 1.
    """
    cells = []
    open_buckets = [(1, 0, 1 << bits)]
    prefix = [0]
    for cell in range(1 << bits):
        prefix.append(prefix[-1] + counts.get(cell, 0))
    while open_buckets:
        bucket, low, high = open_buckets.pop()
        if prefix[high] - prefix[low] > capacity and high - low > 1:
            middle = (low + high) // 2
            open_buckets += [(2 * bucket, low, middle), (2 * bucket + 1, middle, high)]
        else:
            cells += [(cell, bucket) for cell in range(low, high)]
    return cells


def _placed(docs: DataFrame, capacity: int) -> DataFrame:
    """Texts with their key and the bucket that the directory names for it:
    (bucket, key, doc_id, text)."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    total = texts.agg(F.approx_count_distinct("key")).first()[0]
    bits = min(MOST_BITS, max(0, (total // capacity).bit_length() + 2))
    # The top bits, unsigned, so that a cell is a range of keys.
    cell = F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)
    texts = texts.withColumn("cell", cell)
    counts = {r["cell"]: r["n"] for r in texts.groupBy("cell").agg(F.approx_count_distinct("key").alias("n")).collect()}
    buckets = docs.sparkSession.createDataFrame(directory(counts, bits, capacity), "cell int, bucket int")
    # A few cells for each BUCKET_ENTRIES texts; so the texts stay where they are.
    return texts.join(F.broadcast(buckets), "cell").select("bucket", "key", "doc_id", "text")


def build_index(placed: DataFrame) -> DataFrame:
    """The saved index: (bucket, key, chain, text_sha256, keep_id, group_size).

    One row per distinct text.  Texts meet in the bucket of their key, where
    their bytes are compared; ``chain`` counts the different ones of a key.
    """
    # Copies of a text are folded before they are shuffled.
    entries = placed.groupBy("bucket", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = saved(entries.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "exact-entries")
    chain = "row_number() OVER (PARTITION BY bucket, key ORDER BY text_sha256) AS chain"
    chained = entries.selectExpr("bucket", "key", chain, "text_sha256", "keep_id", "group_size")
    owned = chained.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "chain")
    return saved(owned, "exact-index")


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Find documents with identical texts; the largest doc_id stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: (doc_id, keep_id, group_size, kept, text_sha256).
    A null text equals the empty text.  Nothing is normalised.  Of rows that
    repeat the same doc_id with the same text, all have ``kept`` true.
    A null doc_id is never the one that stays, unless its group has no other;
    ``keep_id`` is then null and ``kept`` true.
    """
    placed = _placed(docs, capacity)
    index = build_index(placed)
    # Every document looks its text up in the chain of its key and bucket.
    probes = placed.select("doc_id", "bucket", "key", F.sha2("text", 256).alias("text_sha256"))
    return probes.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"
    )
