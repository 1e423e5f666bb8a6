"""Text quality by compression.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts.  A text is compressed with each, in blocks, so that a dictionary
matters all along a long text.  The difference of the compressed sizes,
normalised by their sum, becomes a calibrated score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.labelled import fit_logistic, logistic, training_sample

# Labelled documents of each class that are used for training, at most.
SAMPLE_PER_CLASS = 4_000
# Bytes of one compressed block.
BLOCK = 256
# Bytes of each dictionary.
DICTIONARY = 110_000
# Blocks of one text that go into the training of a dictionary.
BLOCKS_PER_TEXT = 8
LEVEL = 3


def blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and of bad text, and the calibration curve."""

    good: bytes
    bad: bytes
    curve: tuple[float, float] = (1.0, 0.0)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        return out


def measure(text: str, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Positive when the good dictionary suits the text better; 0 if empty."""
    good, bad = (sum(len(c.compress(b)) for b in blocks(text)) for c in compressors)
    return (bad - good) / max(1, bad + good)


def sample_blocks(text: str) -> list[bytes]:
    """``BLOCKS_PER_TEXT`` blocks spread evenly over a text."""
    parts = blocks(text)
    return [parts[i] for i in sorted(set(np.linspace(0, len(parts) - 1, BLOCKS_PER_TEXT).astype(int)))] if parts else []


def train_dictionary(samples: list[bytes]) -> bytes:
    """The pieces that many of the samples share."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples, k=200, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to choose from
        return b"".join(samples)[-DICTIONARY:].ljust(8, b" ")


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train the dictionaries and the calibration from labelled documents.

    ``labels`` has (doc_id, quality) with 1 for good and 0 for bad; other
    values are left out.  At most ``per_class`` documents of each class are
    used: half of them for the dictionaries, the others for the calibration.
    """
    sample = training_sample(docs, labels, "quality", per_class).withColumn("half", F.abs(F.xxhash64("text")) % 2)

    def cut(batches):
        for batch in batches:
            rows = [(label, b) for text, label in zip(batch["text"], batch["label"]) for b in sample_blocks(text)]
            yield pd.DataFrame(rows, columns=["label", "block"])

    # At most 2 * per_class * BLOCKS_PER_TEXT blocks of BLOCK bytes.
    found = sample.where("half = 0").mapInPandas(cut, "label int, block binary").toPandas()
    good, bad = (train_dictionary([bytes(b) for b in sorted(found["block"][found["label"] == c])]) for c in (1, 0))
    model = QualityModel(good, bad)

    def run(batches):
        compressors = model.compressors()
        for batch in batches:
            yield pd.DataFrame({"value": [measure(t, compressors) for t in batch["text"]], "label": batch["label"]})

    measured = sample.where("half = 1").mapInPandas(run, "value double, label int").toPandas()
    return QualityModel(good, bad, fit_logistic(measured["value"].to_numpy(), measured["label"].to_numpy()))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: (doc_id, score), score from 0 (bad) to 1.

    Null and empty texts get the score of a text that suits both
    dictionaries alike.
    """

    def run(batches):
        compressors = model.compressors()
        for batch in batches:
            values = np.array([measure(t or "", compressors) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": logistic(values, model.curve)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, score double")
