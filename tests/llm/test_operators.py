"""Corpus operators on small made-up rows, against brute force or an exact round trip."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendgauge.llm import fingerprints, languages, near_duplicates, neighbours, packing, passages, pieces, quality, toxicity
from spendgauge.llm.components import connected_components
from spendgauge.llm.url_lists import judge_captures

ENGLISH = "a the cat and the dog were in the garden with that thing which they wanted to have".split()
GERMAN = "der hund und die katze waren nicht im garten sondern auf einem schönen großen dach".split()


def prose(rng, words, count):
    return " ".join(rng.choice(words) for _ in range(count)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: prose, a near copy, an exact copy, a long one, and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{i:x}" for i in range(4000)]
    texts = [prose(rng, vocabulary, n) for n in (120, 300, 80, 5, 3000)]
    shared = prose(rng, vocabulary, 30)
    texts += [texts[0], texts[1].replace("w1", "v1", 3), f"{texts[2]} {shared}", f"{shared} {prose(rng, vocabulary, 40)}",
              "", " \n\t ", None, "one", "one", "é" * 60, "die " * 400, "die " * 100]
    return spark.createDataFrame([(i, t, f"x{i}") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, w, 60), lang) for i, (w, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    model = languages.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = prose(rng, ENGLISH, 60) + prose(rng, GERMAN, 30)
    asked = [(1, prose(rng, GERMAN, 20), 5), (2, mixed, 5), (3, None, 5), (4, "12 34!", 5), (5, "", None)]
    found = languages.identify_languages(spark.createDataFrame(asked, "doc_id long, text string, score int"), model)
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert by_id[1]["lang_pred"] == "de" and by_id[1]["languages"] == ["de"]
    assert by_id[2]["lang_pred"] == "en" and by_id[2]["score"] == pytest.approx(2 / 3, abs=0.1)
    assert [by_id[i]["lang_pred"] for i in (3, 4, 5)] == ["und"] * 3


def test_without_labelled_rows_no_language_is_found(spark):
    rows = spark.createDataFrame([(1, "the cat", None), (2, None, None)], "doc_id long, text string, lang string")
    found = languages.identify_languages(rows, languages.fit_language_model(rows)).collect()
    assert {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}


@pytest.mark.parametrize("capacity", [16, 64, 2048])
def test_packing_holds_every_token_once(documents, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents, path, capacity=capacity).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= capacity
    tokenizer = packing.Tokenizer.from_file(path)
    for doc_id, text, _ in documents.collect():
        own = rows[rows["doc_id"] == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (own["doc_tokens"] == len(ids)).all()


def test_new_words_reach_the_tokenizer_a_bounded_number_at_a_time(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    sizes, direct = [], encoder._direct
    monkeypatch.setattr(encoder, "_direct", lambda texts: sizes.append(sum(len(t.split()) for t in texts)) or direct(texts))
    text = " ".join(f"w{i:x}" for i in range(30_000))
    found = encoder.encode([text])[0].tolist()
    assert max(sizes) <= 10_000
    assert found == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_cost_as_little_as_the_best_choice():
    rng = random.Random(3)
    for _ in range(200):
        places = sorted(rng.sample(range(1, 40), 12))
        if max(np.diff([0, *places])) > 10:
            continue
        costs = [rng.randrange(6) for _ in places]
        best = {0: 0}
        for j, place in enumerate(places[:-1]):
            best[place] = min(best[i] + 10 - place + i for i in best if place - i <= 10) + costs[j]
        cuts = packing.choose_cuts(np.array(places), np.array(costs), 10)
        paid = sum(10 - b + a + costs[places.index(b)] for a, b in zip([0, *cuts], cuts, strict=False))
        assert paid == min(v for i, v in best.items() if places[-1] - i <= 10)


def test_judged_captures(spark):
    t = "2026-01-0{} 00:00:00".format
    changes = spark.createDataFrame([("Example.com/", True, t(2)), ("example.com", False, t(4)), ("example.com", True, t(6)),
                                     ("a.org/x", True, t(1)), (None, True, t(1))], "entry string, listed boolean, at string")
    pages = [(1, "http://www.example.com/a", t(1)), (2, "http://www.example.com/a", t(2)), (3, "https://EXAMPLE.com:80", t(4)),
             (4, "http://u@example.com?q", t(7)), (5, "http://a.org/x/y", t(3)), (6, "http://a.org/xy", t(3)), (7, None, t(3)),
             (8, "http://myexample.com/", t(3)), (9, "nonsense", t(3)), (2, "http://www.example.com/a", t(2))]
    captures = spark.createDataFrame(pages, "page_id long, url string, at string").withColumn("fetched_at", F.to_timestamp("at"))
    found = judge_captures(captures, changes.withColumn("changed_at", F.to_timestamp("at")))
    assert found.count() == 10
    assert {r["page_id"]: r["entry"] for r in found.where("blocked").collect()} == {
        2: "example.com", 4: "example.com", 5: "a.org/x"}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 8))
    points[100:300] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    for query in range(0, 600, 50):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        nearest = np.lexsort((np.arange(600), distance))[:10]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["vec_id"].tolist() == nearest.tolist() and own["score"].tolist() == distance[nearest].tolist()
    assert set(found["query_id"]) == set(range(0, 600, 50))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    # Made-up insults among harmless words.
    rng = random.Random(2)
    rows = [(i, prose(rng, ENGLISH, 30) + (" you grumbler" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity_model(docs, docs)


def test_toxicity_sees_through_spelling(spark, toxicity_model):
    asked = ["you grumbler", "you gr0mbler the", "a g r u m b l e r", "GRUUUUMBLER!", "the cat", "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), toxicity_model)
    score = [r["score"] for r in scored.orderBy("doc_id").collect()]
    assert score[0] > 0.5 and score[2] > 0.5 and score[3] > 0.5
    assert max(score[4:]) < 0.5


@pytest.mark.parametrize("before", ["the cat and the dog have", "the cat and the dog have " * 50])
def test_toxicity_reads_long_spans_whole(toxicity_model, before):
    # A made-up insult, written apart; it begins at the 20th letter or far behind.
    spaced = " ".join(f"{before} grumbler".replace(" ", ""))
    assert toxicity.evidence(spaced, toxicity_model.scorer())[0] == toxicity.evidence("grumbler", toxicity_model.scorer())[0] > 0


@pytest.mark.parametrize("text", ["you grummbler", "you grum bler", "a gr umb ler!", "you g-rumbler", "you grumb1er the", "you grum blers", "the 8080 cat"])
def test_toxicity_reads_every_kind_of_disguise(toxicity_model, text):
    # Made-up insults: a doubled letter, split words, an inner sign, a digit for a letter, and digits only.
    scores = toxicity.ToxicityModel(toxicity_model.trigrams, toxicity_model.weights | {"bobo": 5.0}).scorer()
    assert toxicity.evidence(text, scores)[0] > 1 and toxicity.evidence("the cat and the dog", scores)[0] == 0


def test_quality_prefers_what_resembles_good_text(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, ENGLISH, 80) if i % 2 else prose(rng, ["###", "$$$", "WIN!!", "FREE!!"], 80), i % 2) for i in range(400)]
    model = quality.fit_quality_model(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    asked = spark.createDataFrame([(1, prose(rng, ENGLISH, 50)), (2, "FREE!! ### WIN!! $$$ FREE!!"), (3, ""), (4, None)],
                                  "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in quality.score_quality(asked, model).collect()}
    assert score[1] > 0.5 > score[2] and 0 <= score[3] == score[4] <= 1


def test_near_duplicates_equal_brute_force(documents):
    found = {r["doc_id"]: r for r in near_duplicates.link_near_duplicates(documents, width=4).collect()}
    sets = {}
    for doc_id, text, _ in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert {i for i, r in found.items() if r["kept"]} == set(component.values())
    assert component[6] == 1 and component[5] == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 3), (None, 4)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {5: 3, 3: 3}


def test_repeated_passages_equal_brute_force(documents):
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents).collect()}
    seen = set()
    for doc_id, text, score in documents.orderBy("doc_id").collect():
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {k for i, s in enumerate(strings) if s in seen for k in range(i, i + 50)}
        seen.update(strings)
        row = found[doc_id]
        assert bytes(row["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (row["n_bytes"], row["n_removed"], row["score"]) == (len(data), len(gone), score)
        assert row["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_later_copies_are_known_before_anything_is_sorted(spark):
    long = "w" * 60
    rows = [(3, long), (1, long), (1, long), (2, None), (4, "short"), (5, "short"), (3, long + "x"), (6, long + "x")]
    texts = spark.createDataFrame(rows, "id long, text string").withColumn("text", F.col("text").cast("binary"))
    assert sorted((r["id"], r["end"]) for r in passages.later_copies(texts).collect()) == [(3, 60), (6, 61)]


def test_texts_are_cut_in_one_pass(spark, documents):
    # Made up for the test: 49 bytes and half of the letter after them are repeated.
    split = spark.createDataFrame([(100, "q" * 49 + "é", ""), (101, "z" + "q" * 49 + "è.", "")], documents.schema)
    docs = documents.unionByName(split).withColumn("n_chars", F.length("text"))
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    found = {r["doc_id"]: r for r in cut.collect()}
    assert (found[101]["text"], found[101]["n_chars"]) == ("z.", 2)
    for row in passages.remove_repeated_passages(docs).where("text is not null").collect():
        assert found[row["doc_id"]]["text"] == bytes(row["kept"]).decode("utf-8", "ignore")


def test_multikey_order_sorts_rows():
    rows = np.random.default_rng(1).integers(0, 2, (500, 21)).astype(np.uint8)
    assert [r.tobytes() for r in rows[passages.multikey_order(rows)]] == sorted(r.tobytes() for r in rows)


def test_pieces_are_those_of_the_library(documents, spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        definition = file.read()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    texts = [r["text"] for r in documents.collect()] + ["  two  blanks ", "a\n\nb", "日本 😀"]
    texts += ["".join(rng.choice("abet hioRs.,-=\n ") for _ in range(40)) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = rows.withColumn("ids", pieces.encode_pieces(F.col("text"), definition))
    for row in encoded.withColumn("back", pieces.decode_pieces(F.col("ids"), definition)).collect():
        assert row["back"] == row["text"]
        if row["text"] is not None:
            assert np.frombuffer(row["ids"], "<i4").tolist() == library.encode(row["text"])


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    first = [rng.choice(words) for _ in range(400)]
    other = first[:300] + [rng.choice(words) for _ in range(100)]
    texts = [" ".join(first), " ".join(other), " ".join(reversed(first)), "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    picks = {r["k"]: r["picks"] for r in fingerprints.fingerprints(rows, ["k"]).collect()}
    assert picks[0] == picks[2] and picks[3] == picks[4]
    assert sum(a == b for a, b in zip(picks[0], picks[1], strict=True)) / len(picks[0]) == pytest.approx(0.6, abs=0.25)


def test_long_texts_without_a_common_word_differ(spark):
    texts = [" ".join(f"{side}{i}" for i in range(20_000)) for side in "ab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    first, second = (r["picks"] for r in fingerprints.fingerprints(rows, ["k"]).collect())
    assert sum(a == b for a, b in zip(first, second, strict=True)) <= 1


def test_next_text_follows_ids(documents):
    rows = fingerprints.with_next_text(documents, "doc_id", "text").where("extra = 0").collect()
    texts = [r["text"] or "" for r in documents.orderBy("doc_id").collect()]
    assert {r["id"]: r["next_text"] for r in rows} == {i: texts[(i + 1) % len(texts)] for i in range(len(texts))}


@pytest.mark.parametrize("operator", [
    near_duplicates.link_near_duplicates, passages.remove_repeated_passages,
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: fingerprints.with_next_text(d, "doc_id", "text"),
    lambda d: languages.identify_languages(d, languages.fit_language_model(d.withColumn("lang", F.lit(None).cast("string")))),
    lambda d: quality.score_quality(d, quality.fit_quality_model(d.withColumn("quality", F.lit(1)))),
    lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity_model(d, d.withColumn("toxic", F.lit(1))))])
def test_empty_tables_give_empty_results(documents, operator):
    assert operator(documents.where("doc_id < 0")).count() == 0


def test_held_out_share():
    assert sum(zlib.crc32(str(i).encode()) % 5 == 0 for i in range(1000)) == pytest.approx(200, abs=40)


def test_words_of_all_lengths_are_encoded_together(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = pieces.PieceModel(file.read())
    sizes, segment = [], model._segment
    monkeypatch.setattr(model, "_segment", lambda points, *rest: sizes.append(points.shape) or segment(points, *rest))
    # Made up for the test: words of one to thirty letters, one with a character that has no piece.
    text = " ".join(["abcdefghijklmnopqrstuvwxyzabcd"[:n] for n in range(1, 31)] + ["x\U0001F9FFy"])
    assert model.decode(model.encode([text])[0]) == text
    assert len(sizes) == 1


def test_known_words_are_not_encoded_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        definition = file.read()
    model, sizes = pieces.PieceModel(definition), []
    model.encode(["the garden"])
    segment = model._segment
    monkeypatch.setattr(model, "_segment", lambda points, *rest: sizes.append(points.shape) or segment(points, *rest))
    texts = ["garden, the.", "", "(the) cat's \U0001F9FF\n\nend", "  "]
    found = [ids.tolist() for ids in model.encode(texts)]
    model.encode(texts)
    assert len(sizes) == 1
    model.encode(["garden; the:"])
    assert sizes[1:] == [(1, 2)]
    # With hardly any room for words, they are encoded anew and stay the same.
    monkeypatch.setattr(pieces, "WORD_BITS", 2)
    monkeypatch.setattr(pieces, "CACHE_IDS", 10)
    small = pieces.PieceModel(definition)
    assert [[ids.tolist() for ids in small.encode(texts)] for _ in range(3)] == [found] * 3
