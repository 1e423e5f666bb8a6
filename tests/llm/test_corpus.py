"""Scores, chat windows, mixing and packing. All texts are made up."""


import random

import numpy as np

from tillflow.llm import chat, jobs, mixing, packing, quality, toxicity


def test_scores_hold_on_labels_that_were_held_out(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    for job, label in ((jobs.toxicity_of_documents, "toxic"), (jobs.quality_of_documents, "quality")):
        rows = job(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        right = {c: np.mean([p == y for p, y in rows if y == c]) for c in (0, 1)}
        assert min(right.values()) > 0.85, (label, right)


def test_folded_terms_and_exceptions():
    found = toxicity.Lexicon({"idiot": 1.0, "trash": 1.0}).automaton()
    assert toxicity.measure("You 1d10t", found) > 0 and toxicity.measure("іdіоt!", found) > 0
    assert toxicity.measure("", found) == toxicity.measure("into the trash can", found) == toxicity.measure("xidiot", found) == 0


def test_odd_texts_get_scores(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (4, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scores = toxicity.toxicity_scores(docs, toxicity.learn_lexicon(docs, labels)).collect()
    scores += quality.quality_scores(docs, quality.learn_quality(docs, labels)).collect()
    assert len(scores) == 8 and all(0 <= r.score <= 1 for r in scores)


def test_windows_tell_the_conversations_they_were_made_of(spark):
    hard = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "\\", "<<|text|>", "a\nb", "", None, "[\\\\INST]"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", None, "x<|text|>"]) if t else "system", rng.choice(hard) if rng.random() < 0.5 else "word " * rng.randrange(40)) for c in range(25) for t in range(rng.randrange(1, 12))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(df, budget=50, history=20)
    told = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for c in {r[0] for r in rows}:
        turns = [(r or "", t or "") for k, _, r, t in rows if k == c]
        assert [tuple(t) for t in told[c].turns] == turns
        assert told[c].loss_texts == [t for r, t in turns if r == "assistant"]
    assert all(r.formatted.startswith("<|role|>system<|text|>") for r in windows.collect())


def test_windows_keep_to_the_budget(spark):
    """Made-up conversations whose system turn stands anywhere."""
    rng = random.Random(9)
    rows = []
    for c in range(40):
        n = rng.randrange(1, 25)
        system = rng.randrange(-3, n)
        rows += [(c, t, "system" if t == system else rng.choice(["user", "assistant"]), " ".join(["w"] * rng.choice([1, 5, 20, 60, 150]))) for t in range(n)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    systems = {c: text for c, _, role, text in rows if role == "system"}
    several = 0
    for r in chat.chat_windows(df, budget=200, history=40).collect():
        turns = [t.split("<|role|>")[1].split("<|text|>") for t in r.formatted.split("<|end|>")[:-1]]
        if r.conv_id in systems:
            assert turns[0] == ["system", systems[r.conv_id]]
        if len(turns) > 1 + (r.conv_id in systems):
            several += 1
            assert sum(len(text.split()) for _, text in turns) <= 200
    assert several > 40


def test_packed_sequences_follow_a_given_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 3000)
    docs = spark.createDataFrame([(i, "word " * (1 + i % 90), 5000 - i) for i in range(1000)], "doc_id long, text string, place int")
    packed = packing.packed_sequences(docs, jobs.tokenizer_file(), 256, order=["place"]).orderBy("sequence_id", "offset").collect()
    places = [5000 - r.doc_id for r in packed]
    # Only neighbours of one group may change places.
    assert max(max(places[: k + 1]) - p for k, p in enumerate(places)) < 200
    assert sum(r.length for r in packed) == sum(2 + i % 90 for i in range(1000))


def test_sources_keep_to_their_weights():
    blocks, weights = {"a": 900, "b": 300, "c": 10, None: 35}, {"a": 5.0, "b": 3.0, "c": 1.0, None: 0.7}
    plan = mixing.phases(blocks, weights)
    slots = sorted(first_slot + k // quota * length + table[k % quota] for s, steps in plan.items() for p, (first, first_slot, quota, length, table) in enumerate(steps) for k in range((steps[p + 1][0] if p + 1 < len(steps) else blocks[s]) - first))
    assert slots == list(range(sum(blocks.values())))
    quota = mixing.quotas(weights, 100)
    for s, table in mixing.earliest_deadline_first(quota).items():
        done = np.cumsum(np.isin(np.arange(100), table))
        assert np.abs(done - quota[s] * np.arange(1, 101) / 100).max() < 1


def test_mixing_keeps_all_rows_and_columns(spark):
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else f"s{i % 3}", "t") for i in range(500)] + [(1, "s1", None)], "doc_id long, source string, text string")
    mixed = mixing.in_mixed_order(mixing.mix_sources(docs, {"s0": 3.0}))
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    rng = random.Random(7)
    texts = {i: " ".join(rng.choice(["It's", "ünder", "12,", "x.", "ΑΣ", "ok..", "J̌"]) for _ in range(rng.randrange(900))) for i in range(60)} | {90: None, 91: "", 92: "word " * 20_000}
    file = jobs.tokenizer_file()
    rows = packing.packed_sequences(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), file).collect()
    sequences = {}
    for i, text in texts.items():
        ids = packing.Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids + [packing.SEPARATOR]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist() == ids
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        size = sum(n for _, n in pieces)
        assert size <= 2048 and size & (size - 1) == 0  # no padding is left


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        kept = out.count()
        assert 0.7 * docs.count() < kept <= docs.count()
        docs = out
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == kept
