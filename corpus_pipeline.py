"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` are (name, function) pairs.  Each function takes (spark, docs,
folder) and returns a DataFrame, which is written and read again as the next
stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import jaccard, lines, mixing, packing, toxicity
from tillflow.llm.jobs import tokenizer_file
from tillflow.llm.labelled import CUT
from tillflow.llm.tables import corpus_table, saved


def _narrow(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns, and the others in one named ``document``, so that none of
    these gets in an operator's way."""
    others = [F.col(c) for c in docs.columns if c not in columns]
    return docs.select(*(c for c in docs.columns if c in columns), F.struct(F.lit(0).alias(""), *others).alias("document"))


def _widened(narrow: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``_narrow``."""
    return narrow.select(*(F.col(c) if c in narrow.columns else F.col("document")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity score does not reject."""
    labels = corpus_table(spark, folder, "labels")
    lexicon = toxicity.learn_lexicon(docs, labels)
    return toxicity.without_toxic(docs, lexicon, CUT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line only in the first document that has it."""
    return _widened(lines.without_repeated_lines(_narrow(docs, "doc_id", "text", "n_chars")), docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = jaccard.near_duplicates(docs, parts=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that every stretch mixes the sources."""
    return _widened(mixing.in_mixed_order(mixing.mix_sources(_narrow(docs, "doc_id", "source"))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, in the order in which
    the documents are stored."""
    stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return packing.packed_sequences(stored, tokenizer_file(), order=["file", "row"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline/" + name.replace(" ", "-"))
    return docs
