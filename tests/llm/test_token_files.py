from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from tillflow.llm import token_files
from tillflow.llm.jobs import tokenizer_file

DOCS = "doc_id bigint, text string, start int"
MANY = np.random.default_rng(3)
IDS = {
    "none": [],
    "one": [7],
    "equal": [9] * 1000,
    "widest": [0, 2**32 - 1] * 400,
    "one outlier": [5] * 255 + [2**31] + [5] * 10,
    "any": MANY.integers(0, 2**32, 3000),
    "like words": MANY.zipf(1.3, 20_000) % 49_000,
}


@pytest.mark.parametrize("name", IDS)
def test_file_round_trip(tmp_path, name):
    ids = np.array(IDS[name], dtype="<u4")
    cut = [ids[: len(ids) // 3], ids[len(ids) // 3 :]]
    token_files.write_file(LocalFileSystem(), f"{tmp_path}/file", [4, -2], cut)
    file = token_files.TokenFile(LocalFileSystem(), f"{tmp_path}/file")
    assert file.doc_ids.tolist() == [4, -2]
    assert file.lengths.tolist() == [len(c) for c in cut]
    assert np.array_equal(file.tokens(0, len(ids)), ids)
    for begin, end in [(0, 1), (255, 257), (300, 300), (len(ids) // 2, len(ids))]:
        if end <= len(ids):
            assert np.array_equal(file.tokens(begin, end), ids[begin:end])


def test_blocks_are_smaller_than_plain_ids(tmp_path):
    ids = np.array(IDS["like words"], dtype="<u4")
    token_files.write_file(LocalFileSystem(), f"{tmp_path}/file", [1], [ids])
    assert os.path.getsize(tmp_path / "file") < 2 * len(ids)


def test_every_document_comes_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 500)
    texts = ["", None, "a", "Mixed CASE, and punctuation.", "naïve 東京 😀 é", "</s> <|endoftext|>", "word " * 3000, "a\nb\tc  d"]
    # Repeated rows, and a column named like one of the result.
    rows = [(100 - 7 * i, t, i) for i, t in enumerate(texts)] + [(5, "twice", 0), (5, "twice", 0), (5, "other", 0)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    listed = token_files.write_tokens(docs, tokenizer_file(), f"{tmp_path}/out")
    got = token_files.read_tokens(listed, f"{tmp_path}/out").orderBy("start").collect()

    plain = Tokenizer.from_file(tokenizer_file())
    want = sorted((doc_id, [*plain.encode(text or "", add_special_tokens=False).ids, 2]) for doc_id, text, _ in rows)
    have = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got]
    assert [d for d, _ in have] == [d for d, _ in want]
    assert sorted(have) == want
    at = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (at, len(r["ids"]) // 4)
        at += r["n_tokens"]


def test_files_of_no_documents(spark, tmp_path):
    listed = token_files.write_tokens(spark.createDataFrame([], DOCS), tokenizer_file(), f"{tmp_path}/out")
    assert token_files.read_tokens(listed, f"{tmp_path}/out").count() == 0


def test_tokens_of_a_whole_table(spark, sf001):
    from tillflow.llm.jobs import tokens_in_files

    got = {r["doc_id"]: r for r in tokens_in_files(spark, sf001).collect()}
    plain, at = Tokenizer.from_file(tokenizer_file()), 0
    for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect():
        ids = np.array([*plain.encode(r["text"] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        row = got.pop(r["doc_id"])
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert not got
