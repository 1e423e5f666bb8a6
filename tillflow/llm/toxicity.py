"""Toxicity by a weighted lexicon.

Texts are lower-cased and folded: letters of other scripts that look like
Latin ones, and digits and signs that stand for letters, become those
letters.  An Aho-Corasick automaton finds all terms in one pass.  A term
counts where a word begins with it, unless it lies in an exception phrase.
The summed weights, normalised by the length of the text, become a
calibrated score.  Weights, further terms and the calibration are learned
from a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.labelled import fit_logistic, logistic, training_sample

# Common insults; labelled texts add others and set the weights.
INSULTS = (
    "bastard clown coward creep disgusting dumb filth fool freak idiot imbecile jerk loser moron "
    "pathetic pig scum stupid trash ugly vermin worthless"
).split()
# Phrases in which such words are harmless.
EXCEPTIONS = ("class clown", "clown fish", "creep rate", "guinea pig", "jerk chicken", "pathetic fallacy", "trash bag", "trash bin", "trash can")
# Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE_PER_CLASS = 8_000
# Terms that are learned, at most.
LEARNED_TERMS = 5_000

# Look-alike letters and signs, and what they stand for.
_LOOKS = str.maketrans(
    "авеікмнорстухѕјԁɡοαεικνρτυχ013457@$",
    "abeikmhopctyxsjdgoaeikvptuxoieastas",
)
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    return text.lower().translate(_LOOKS)


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, exception phrases, and the calibration curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float] = (1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in map(fold, self.exceptions):
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def hits(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, float]]:
    """Terms with weights where a word of a folded text begins with them,
    outside exception phrases."""
    found, spared = [], []
    if len(automaton):
        for last, (length, weight) in automaton.iter(text):
            first = last - length + 1
            if first == 0 or not text[first - 1].isalnum():
                (spared if weight is None else found).append((first, last, weight))
    return [(text[a : b + 1], w) for a, b, w in found if not any(c <= a and b <= d for c, d, _ in spared)]


def measure(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the terms in a text, normalised by its length."""
    text = fold(text)
    return math.log1p(sum(w for _, w in hits(text, automaton)) / math.sqrt(1 + text.count(" ")))


def _term_counts(sample: DataFrame) -> DataFrame:
    """In how many texts of each class a word begins with a term."""

    def run(batches):
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = set(_WORD.findall(fold(text)))
                counts[label].update({w[:k] for w in words for k in range(4, min(len(w), 12) + 1)})
        terms = list(counts[0].keys() | counts[1].keys())
        both = [pa.array([c[t] for t in terms], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *both], ["term", "clean", "toxic"])

    return sample.mapInArrow(run, "term string, clean bigint, toxic bigint").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def candidate_terms(rows: list[tuple[str, int, int]], clean: int, toxic: int, candidates: int) -> dict[str, float]:
    """Weights of the terms that may mark toxic texts.

    ``rows`` are (term, clean texts, toxic texts).  A term must be so much
    more frequent in toxic texts that chance among all candidates is ruled
    out; known insults need no such proof.
    """
    weights = {term: 1.0 for term in INSULTS}
    share = toxic / max(1, clean + toxic)
    proof = math.log(max(2, candidates)) + 3
    for term, c, t in rows:
        lift = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        if term in weights:
            weights[term] = max(0.0, min(6.0, lift)) if c + t >= 5 else 1.0
        elif lift > 2.5 and t * -math.log(share) - c * 10 > proof:
            weights[term] = min(6.0, lift)
    return {term: w for term, w in weights.items() if w > 0}


def explaining_terms(texts: list[list[str]]) -> set[str]:
    """Of the terms found in each toxic text, those needed to explain it.

    The term in most unexplained texts is taken, the longest among equals,
    until no term explains two more.  Words that only share the texts of
    insults, as copies of a text make them, drop out.
    """
    where: dict[str, set[int]] = {}
    for i, terms in enumerate(texts):
        for term in terms:
            where.setdefault(term, set()).add(i)
    taken = set()
    while where:
        best = max(where, key=lambda t: (len(where[t]), len(t), t))
        done = where.pop(best)
        if len(done) < 2:
            break
        taken.add(best)
        where = {t: left for t, at in where.items() if (left := at - done)}
    return taken


def learn_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Lexicon:
    """Learn term weights and the calibration from labelled documents.

    ``labels`` has (doc_id, toxic) with 0 or 1; other values are left out.
    At most ``per_class`` documents of each class are used.
    """
    sample = training_sample(docs, labels, "toxic", per_class)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    counts = _term_counts(sample).where("toxic >= 3").persist()
    marked = counts.where("toxic > 4 * clean OR term IN ('" + "','".join(INSULTS) + "')")
    rows = [tuple(r) for r in marked.orderBy(F.desc(F.expr("toxic - 4 * clean")), "term").limit(LEARNED_TERMS).collect()]
    candidates = counts.count()
    counts.unpersist()
    lexicon = Lexicon(candidate_terms(rows, sizes.get(0, 0), sizes.get(1, 0), candidates))

    def explain(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"terms": [sorted({t for t, _ in hits(fold(x), automaton)}) for x in batch["text"]]})

    # The terms found in at most per_class toxic texts.
    found = sample.where("label = 1").select("text").mapInPandas(explain, "terms array<string>").toPandas()["terms"]
    needed = explaining_terms([list(t) for t in found]) | set(INSULTS)
    lexicon = Lexicon({t: w for t, w in lexicon.weights.items() if t in needed})

    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"value": [measure(t, automaton) for t in batch["text"]], "label": batch["label"]})

    measured = sample.mapInPandas(run, "value double, label int").toPandas()  # two numbers for each sampled text
    return Lexicon(lexicon.weights, lexicon.exceptions, fit_logistic(measured["value"].to_numpy(), measured["label"].to_numpy()))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score every whole text: (doc_id, score), score from 0 to 1.

    Null and empty texts score like texts without any term.
    """

    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            values = np.array([measure(t or "", automaton) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": logistic(values, lexicon.curve)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon, cut: float) -> DataFrame:
    """The rows of ``docs`` that score below ``cut``, with all columns."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series(logistic(np.array([measure(t or "", automaton) for t in texts]), lexicon.curve))

    return docs.where(score(F.col("text")) < cut)
