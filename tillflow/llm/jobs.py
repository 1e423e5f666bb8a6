"""Ready-to-run corpus jobs over a folder of tables.

Every function takes ``(spark, folder)``, where ``folder`` holds
``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``, and
returns a DataFrame with one row per document, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import divergence, exact, jaccard, lines, mixing, neighbours, packing, passages, quality, token_files, toxicity
from tillflow.llm.labelled import CUT
from tillflow.llm.tables import corpus_table
from tillflow.session import run_folder

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with earlier documents, up to edits."""
    return passages.shared_passages(corpus_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the embeddings with a cosine of 0.9 or more."""
    return neighbours.near_duplicate_vectors(corpus_table(spark, folder, "embeddings"), 0.9)


def _fold(parts: int, held: int) -> Column:
    """True for the documents whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == held


def _scored(docs: DataFrame, scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs, held = corpus_table(spark, folder, "documents"), _fold(3, 1)
    lexicon = toxicity.learn_lexicon(docs, corpus_table(spark, folder, "labels").where(~held))
    return _scored(docs, toxicity.toxicity_scores(docs, lexicon), held)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    docs, held = corpus_table(spark, folder, "documents"), _fold(4, 2)
    model = quality.learn_quality(docs, corpus_table(spark, folder, "labels").where(~held))
    return _scored(docs, quality.quality_scores(docs, model), held)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 90 % alike."""
    return jaccard.near_duplicates(corpus_table(spark, folder, "documents"), size=3, percent=90)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an earlier document has too."""
    return lines.repeated_lines(corpus_table(spark, folder, "documents")).drop("text_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in the packed sequences."""
    packed = packing.packed_sequences(corpus_table(spark, folder, "documents"), tokenizer_file())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in an order that mixes the sources."""
    return mixing.mix_sources(corpus_table(spark, folder, "documents").select("doc_id", "source"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts."""
    return exact.exact_duplicates(corpus_table(spark, folder, "documents"))


def tokens_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents to binary files, and tell from these
    where each document's tokens lie."""
    written = run_folder(spark, "tokens")
    files = token_files.write_tokens(corpus_table(spark, folder, "documents"), tokenizer_file(), written)
    return token_files.read_tokens(files, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How differently the sources of each language use its words."""
    return divergence.source_divergences(corpus_table(spark, folder, "documents"))
