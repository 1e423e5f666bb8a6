"""How differently the sources of a language use its words.

Every partition folds whole documents into stripes: for each term the number
of documents with it, and its occurrences by source.  Stripes leave the
partition when they fill its memory, and Spark merges those of one term.  Each
merged stripe holds the counts of a term in all sources, so it can be compared
in one place, and only sums and the best few terms go on from there.

Shares are whole numbers in billionths, smoothed as if every term had occurred
twice more everywhere.  Two shares p and q differ by (p - q)^2 / (p + q).
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import saved

# Terms in fewer documents of a language are left out.
LEAST_DOCUMENTS = 10
# Terms reported for each source.
TOP_TERMS = 10
# Counts in a task's stripes before they are spilled.
HELD_COUNTS = 500_000
# Shares compared at once.
COMPARED_SHARES = 2_000_000

# Letters in lower case; every other ASCII byte ends a term.
_TERM_BYTES = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256)).lower()


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts (lang, term, source, n); a null source counts documents."""
    stripes: dict[str, dict[bytes, dict]] = defaultdict(dict)
    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            of_lang = stripes[lang]
            for term, n in Counter(text.as_py().translate(_TERM_BYTES).split()).items():
                stripe = of_lang.get(term)
                if stripe is None:
                    of_lang[term] = {None: 1, source: n}
                    held += 2
                else:
                    stripe[None] += 1
                    if source in stripe:
                        stripe[source] += n
                    else:
                        stripe[source] = n
                        held += 1
            if held > HELD_COUNTS:
                yield from _spilled(stripes)
                stripes.clear()
                held = 0
    yield from _spilled(stripes)


def _spilled(stripes: dict[str, dict[bytes, dict]]) -> Iterator[pa.RecordBatch]:
    for lang, of_lang in stripes.items():
        cells = [(term, source, n) for term, stripe in of_lang.items() for source, n in stripe.items()]
        for first in range(0, len(cells), 100_000):
            term, source, n = zip(*cells[first : first + 100_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array(term, pa.string()), pa.array(source, pa.string()), pa.array(n, pa.int64())],
                ["lang", "term", "source", "n"],
            )


def merged_stripes(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, documents, sources, counts) of the terms in at least
    ``least_documents`` documents of their language."""
    counts = docs.select("lang", "source", "text").mapInArrow(_stripes, "lang string, term string, source string, n bigint")
    # Both groupings use this one shuffle.
    cells = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    stripes = cells.groupBy("lang", "term").agg(
        F.sum(F.expr("IF(source IS NULL, n, 0)")).alias("documents"),
        F.collect_list(F.expr("IF(source IS NULL, NULL, struct(source, n))")).alias("cells"),
    )
    return stripes.where(F.col("documents") >= least_documents).select(
        "lang", "term", "documents", F.col("cells.source").alias("sources"), F.col("cells.n").alias("counts")
    )


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), without overflow."""
    whole = np.asarray(total + 2 * terms, dtype=np.int64)
    out, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + more
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(groups: dict[str, tuple[list[str], list[int], int]], top: int):
    """A function that turns merged stripes into (lang, source, part, item,
    value): sums over this partition's terms for pairs of sources, and the
    partition's best terms of each source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], list] = defaultdict(list)
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                sources, totals, terms = groups[lang]
                rows = np.flatnonzero(langs == lang)
                for first in range(0, len(rows), max(1, COMPARED_SHARES // len(sources))):
                    part = batch.take(pa.array(rows[first : first + max(1, COMPARED_SHARES // len(sources))]))
                    counts = _dense(part, sources)
                    p = shares(counts, np.array(totals, dtype=np.int64), terms)
                    total = sums.setdefault(lang, np.zeros((len(sources), len(sources)), dtype=np.int64))
                    for g in range(len(sources)):
                        total[g] += difference(p[:, g : g + 1], p).sum(axis=0)
                    q = shares(counts.sum(axis=1), sum(totals), terms)[:, None]
                    value = np.where((counts > 0) & (p > q), difference(p, q), -1)
                    _keep_best(best, lang, value, part.column("term"), top)
        out = [
            (lang, groups[lang][0][g], "pair", groups[lang][0][h], int(total[g, h]))
            for lang, total in sums.items()
            for g, h in zip(*np.nonzero(total))
        ]
        out += [(lang, groups[lang][0][g], "term", term.decode(), -value) for (lang, g), terms in best.items() for value, term in terms]
        if out:
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "part", "item", "value"])

    return run


def _dense(part: pa.RecordBatch, sources: list[str]) -> np.ndarray:
    """The counts of each term (row) in each source (column)."""
    lists = part.column("sources")
    row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
    column = {s: i for i, s in enumerate(sources)}
    counts = np.zeros((len(part), len(sources)), dtype=np.int64)
    counts[row, [column[s] for s in lists.flatten().to_pylist()]] = part.column("counts").flatten().to_numpy()
    return counts


def _keep_best(best: dict, lang: str, value: np.ndarray, terms: pa.Array, top: int) -> None:
    """Add the ``top`` terms of each column; ties go to the smaller term."""
    for g in range(value.shape[1]):
        here = np.flatnonzero(value[:, g] >= 0)
        if len(here) > top:
            here = here[value[here, g] >= np.partition(value[here, g], -top)[-top]]
        new = [(-int(value[i, g]), terms[int(i)].as_py().encode()) for i in here]
        best[lang, g] = heapq.nsmallest(top, best[lang, g] + new)


def source_divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of every language, term by term.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored
    and nulls count as ''.  Terms are runs of letters and non-ASCII characters
    with A-Z in lower case.  Returns (lang, source, part, item, value, rank):

    * ``pair``: every other source of the language with the summed difference;
    * ``term``: the ``top`` terms that the source uses more than its language
      does, by difference.

    Ranks start at 1; ties go to the smaller item.  A language without frequent
    terms has pairs with the value 0.  Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripes = saved(merged_stripes(docs, least_documents), "stripes")
    sources = saved(docs.select("lang", "source").distinct(), "stripe-sources")
    totals = stripes.selectExpr("lang", "inline(arrays_zip(sources, counts))").groupBy("lang", "sources").agg(F.sum("counts").alias("n"))
    totals = {(r["lang"], r["sources"]): r["n"] for r in totals.collect()}
    terms = {r["lang"]: r["count"] for r in stripes.groupBy("lang").count().collect()}
    # The report has a row for each pair of sources, so their list is small.
    by_lang: dict[str, list[str]] = defaultdict(list)
    for r in sources.orderBy("lang", "source").collect():
        by_lang[r["lang"]].append(r["source"])
    groups = {lang: (of, [totals.get((lang, s), 0) for s in of], terms.get(lang, 0)) for lang, of in by_lang.items()}

    compared = stripes.select("lang", "term", "sources", "counts").mapInArrow(
        _compare(groups, top), "lang string, source string, part string, item string, value bigint"
    )
    pairs = sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source <> item")
    zero = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = compared.union(zero).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
