"""Mixing, filter audits and conversation repair on made-up rows, against plain enumeration."""

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from spendgauge.llm import conversations, filter_audit, mixing


def expected_audit(docs):
    """Apply the filters one after another, in every order.  docs: (part, failures, good)."""
    rows, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        for order in permutations("ABC"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shapley[part, name] += len(gone)
                failing = sum(name in d[1] for d in own)
                rows[part, "".join(order), step] = (len(left), len(gone), failing - len(gone),
                                                    sum(d[1] == name for d in own), sum(d[2] for d in gone))
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_filter_audit_equals_applying_the_filters(spark):
    rng = random.Random(3)
    docs = [(rng.choice(["x", "y", None]), "".join(c for c in "ABC" if rng.random() < 0.4), rng.random() < 0.5) for _ in range(200)]
    docs.append(("only", "", False))
    table = spark.createDataFrame(docs, "kept string, fails string, good boolean")
    filters = {c: F.when(F.col("fails") != "", F.col("fails").contains(c)) for c in "ABC"}
    found = filter_audit.audit_filters(table, F.col("kept"), filters, {"good": F.col("good")}).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected_audit(docs)
    assert filter_audit.audit_filters(table.limit(0), F.col("kept"), filters, {}).count() == 0


def test_text_failures(spark):
    plain = " ".join(f"word{i}" for i in range(200))
    texts = [(1, plain), (2, plain), (3, None), (4, ""), (5, plain + " #"), (6, "a\x0bb " * 100), (7, plain.upper()), (8, "one two"), (0, "one two")]
    found = filter_audit.text_failures(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    flags = ["short", "repetitive", "shouting", "symbols", "copy"]
    assert {r["doc_id"]: [f for f in flags if r[f]] for r in found} == {
        0: ["short"], 1: [], 2: ["copy"], 3: ["short"], 4: ["short", "copy"], 5: ["symbols"], 6: ["repetitive"],
        7: ["shouting"], 8: ["short", "copy"]}


@pytest.fixture(scope="module")
def sized(spark):
    """Made-up sizes: one source with most rows, one small, one NULL, and sizes of zero, NULL and very many words."""
    rng = random.Random(5)
    rows = [(i, "big" if i % 3 else "small" if i % 2 else None, rng.choice("de"), int(rng.paretovariate(1.2) * 50)) for i in range(3000)]
    rows += [(3000, "big", "d", 0), (3001, "big", "d", None), (3002, "big", "e", 60_000)]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, size long")


def test_mix_meets_targets_of_two_groupings(spark, sized):
    words = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    total = sum(words.values())
    sources = {"big": 0.5 * words["big"], "small": 2.5 * words["small"], None: 1.5 * words[None]}
    languages = {"d": 0.6 * sum(sources.values()), "e": 0.4 * sum(sources.values())}
    tables = {name: spark.createDataFrame(list(wanted.items()), f"{name} string, target double")
              for name, wanted in (("source", sources), ("lang", languages))}
    mix = mixing.mix_documents(sized, tables, "doc_id", "size").toPandas()
    assert sorted(mix["doc_id"]) == list(range(3003)) and mix["copies"].between(0, 3).all()
    assert ((mix["copies"] - mix["rate"]).abs() < 1).all()
    taken = mix["copies"] * mix["size"]
    for name, wanted in (("source", sources), ("lang", languages)):
        for value, target in wanted.items():
            own = mix[name].isna() if value is None else mix[name] == value
            assert taken[own].sum() == pytest.approx(target, abs=0.01 * total)
    again = mixing.mix_documents(sized.repartition(7), tables, "doc_id", "size").toPandas()
    assert again.sort_values("doc_id")["copies"].tolist() == mix.sort_values("doc_id")["copies"].tolist()


def test_mix_repeats_rows_and_takes_all_copies_at_the_limit(spark):
    docs = spark.createDataFrame([(1, "a", 10, "x"), (2, "a", 7, "y"), (3, "b", 5, "z")], "doc_id long, source string, size int, rate string")
    targets = spark.createDataFrame([("a", 51.0), ("b", 0.0)], "source string, target double")
    mix = mixing.mix_documents(docs, {"source": targets}, "doc_id", "size")
    assert Counter(r["rate"] for r in mixing.repeat_documents(docs, mix, "doc_id").collect()) == {"x": 3, "y": 3}
    assert mixing.mix_documents(docs.limit(0), {"source": targets}, "doc_id", "size").count() == 0


def test_share_out_passes_on_what_a_group_cannot_take(spark):
    groups = spark.createDataFrame([("a", 1, 10), ("b", 2, 300), ("c", 3, 30), ("d", 1, 0)], "source string, weight int, words long")
    found = {r["source"]: r["target"] for r in mixing.share_out(groups, 3.0).collect()}
    assert found == {"a": 30.0, "b": 220.0, "c": 90.0, "d": 0.0}


def cheapest(letters):
    """Least cost and first audit, by a search over all edits with their letters spelled out."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(letters) and state in ("", "a"):
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        new = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, new))
        if at < len(letters):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state))
            role, more = letters[at].lower(), 3 * letters[at].isupper()
            if role != "x":
                heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, new))
                if role == new or (role == "s" and not state):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role))


def test_cheapest_edits_equal_a_search():
    endings = conversations.Endings()
    signatures = ["".join(s) for n in (1, 2, 3) for s in product("suaoSUAOx", repeat=n)]
    signatures += ["".join(random.Random(i).choices("suaUAx", k=12)) for i in range(300)]
    for signature in sorted(signatures):
        assert endings.repair(signature) == cheapest(signature[::-1]), signature


#: Invented chat turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
    (2, None, "user", "One."), (2, 4, "user", "Two \n"), (2, 9, "assistant", "Three. \t"), (2, 9, "assistant", "Three. \t"),
    (3, 5, "assistant", None), (4, 1, None, "Lost."), (4, 2, "assistant", "Found."), (None, 1, "user", "Who?"),
    (5, 1, "user", "x" * 100_000 + "."), (5, 2, "assistant", " \x0b "), (5, 3, "tool", ""),
] + [(6, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 25_001)]


def test_conversations_are_diagnosed_and_repaired(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("kept out"))
    found = {r["conv_id"]: r for r in conversations.examined_conversations(turns).collect()}
    faults = {c: tuple(r[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for c, r in found.items() if c != 6}
    assert faults == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 0, 1, 1, 2, 8, "KDKD"), 3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 1, 3, "RK"), None: (0, 0, 0, 0, 0, 3, "KI"), 5: (0, 2, 0, 0, 1, 11, "KDDI")}
    assert found[6]["cost"] == 0 and found[6]["audit"] == "K" * 25_000
    lines = {1: "system:Be kind.\nuser:Hi?\nassistant:Hello!", 3: "", 4: "user:Lost.\nassistant:Found.", None: "user:Who?\nassistant:",
             6: "\n".join(f"{role}:{text}" for conv, _, role, text in TURNS if conv == 6)}
    for conv, text in lines.items():
        assert found[conv]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    repaired = conversations.repair(turns, conversations.diagnose(turns)).where("conv_id is null or conv_id < 6").collect()
    for conv in {r["conv_id"] for r in repaired}:
        roles = "".join(r["role"][0] for r in sorted((r for r in repaired if r["conv_id"] == conv), key=lambda r: r["place"]))
        assert re.fullmatch("s?(ua)+", roles)
    assert conversations.examined_conversations(turns.limit(0)).count() == 0
