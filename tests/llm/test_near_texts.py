"""Near copies, fingerprints and quotations against brute force on invented rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wharf.llm import fingerprints, near_join, quotations
from wharf.llm.links import components


def invented_copies():
    """Families of texts with a few changed words each, besides unrelated, empty and repeated ones."""
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(1, 8)):
                words[rng.randrange(300)] = f"v{rng.randrange(5000)}"
    return texts + ["", None, " ", "short", "short", "short text", texts[0]]


def test_classes_equal_brute_force(spark):
    texts = invented_copies()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_join.near_classes(docs).collect()}
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if (texts[a] or "") == (texts[b] or "") or near_join.jaccard(texts[a], texts[b]) >= 0.8:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if e == high else e for e in expected]
    assert found == dict(enumerate(expected))
    kept = near_join.keep_one(docs.union(docs.limit(3)).withColumn("text_hash", F.lit(1)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))


@pytest.mark.parametrize("block", [1 << 17, 2000])
def test_links_between_all_texts_of_a_class_are_counted(spark, monkeypatch, block):
    monkeypatch.setattr(near_join, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    texts = invented_copies()
    words = [f"c{k}" for k in range(300)]
    # A large class, of which not all texts are similar to each other.
    for _ in range(40):
        texts.append(" ".join(words[:100] + [w if rng.random() > 0.025 else f"d{rng.randrange(5000)}" for w in words[100:]]))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    different = {t for t in texts if t}
    expected = [sum(t != other and near_join.jaccard(t, other) >= 0.8 for other in different) for t in texts]
    assert {r["doc_id"]: r["n_links"] for r in near_join.near_classes(docs).collect()} == dict(enumerate(expected))
    assert len(set(expected[-40:])) > 5


def test_shingles_in_common_are_those_of_both_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 40_000, 9000, dtype=np.int64)) for _ in range(5)]
    assert near_join.shared_shingles(sets[:2], sets[2:]).tolist() == [[len(set(a) & set(b)) for b in sets[2:]] for a in sets[:2]]


def test_no_pair_is_lost_among_texts_that_share_a_template(spark):
    rng = random.Random(3)
    # Invented texts: strangers share a template and are about 0.73 alike, pairs about 0.81.
    template = [f"t{k}" for k in range(340)]
    texts = []
    for k in range(250):
        own = [f"o{k}x{i}" for i in range(62)]
        texts.append(" ".join(template + own))
        if k < 60:
            texts.append(" ".join(template + own[:22] + [f"p{k}x{i}" for i in range(40)]))
    rng.shuffle(texts)
    sets = [set(near_join.shingles(t).tolist()) for t in texts]
    near = {(a, b) for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(near) == 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_join.near_classes(docs).collect()}
    assert {(c, d) for d, c in found.items() if c != d} == near


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["label"] for r in components(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_fingerprints_follow_the_votes_and_search_finds_all(spark):
    rows = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, None), (4, "one"), (5, "word " * 70_000)], "id int, text string")
    prints = {r["id"]: r["fingerprint"] for r in fingerprints.fingerprints(rows, ["id"]).collect()}
    assert prints[1] == prints[2] and prints[3] == 0 and len(prints) == 5
    assert prints[4] == spark.range(1).select(F.xxhash64(F.lit("one"))).first()[0]
    rng = random.Random(4)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    base = [rng.getrandbits(64) for _ in range(30)]
    stored = base + [b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (1, 3, 4)]
    frame = lambda values: spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = {(r["query"], r["fingerprint"]) for r in fingerprints.find_near(frame(base), frame(stored)).collect()}
    assert found == {(signed(a), signed(b)) for a in base for b in stored if (a ^ b).bit_count() <= 3}


def test_quotations_build_conversations(spark):
    # Made-up messages.
    rows = [("m", 1, "a", "Shall we meet?"), ("m", 2, "b", "> Shall  we meet?\nYes."), ("m", 3, "c", ">> shall we meet?\n> Yes.\nGood."),
            ("m", 4, "d", "> Unknown words\nHello"), ("m", 5, "e", "Shall we meet?"), ("m", 6, "f", "> Shall we meet?\nNo."),
            ("n", 7, "g", "> Yes.\nElsewhere"), (None, 8, "h", "> Yes."), ("m", None, "i", None), ("m", 3000, "j", "> Good.\nLate")]
    messages = spark.createDataFrame(rows, "mailbox string, sent long, id string, text string")
    found = {r["id"]: (r["parent"], r["conversation"], r["depth"], r["own_text"]) for r in quotations.link_replies(messages).collect()}
    assert found == {"a": (None, "a", 0, "Shall we meet?"), "b": ("a", "a", 1, "Yes."), "c": ("b", "a", 2, "Good."), "d": (None, "d", 0, "Hello"),
                     "e": (None, "e", 0, "Shall we meet?"), "f": ("e", "e", 1, "No."), "g": (None, "g", 0, "Elsewhere"), "h": (None, "h", 0, ""),
                     "i": (None, "i", 0, ""), "j": ("c", "a", 3, "Late")}
    assert quotations.link_replies(messages.limit(0)).count() == 0


def test_partial_and_deeper_quotations_find_their_message(spark):
    # Made-up messages.
    rows = [("m", 1, "a", "Hello all\n\nShall we meet on Monday?\nOr on Friday?\n\nRegards"), ("m", 2, "b", "Regards"),
            ("m", 3, "c", "> Shall we meet on Monday?\nNo.\n> Or on Friday?\nYes."), ("m", 4, "d", "> Shall we meet on Monday? Or on\n> Friday?\n>\n> Regards\nNever."),
            ("m", 5, "e", ">> Or on Friday?\n> A lost answer\nFine."), ("m", 6, "f", "> Regards\nThanks.")]
    found = {r["id"]: r["parent"] for r in quotations.link_replies(spark.createDataFrame(rows, "mailbox string, sent long, id string, text string")).collect()}
    assert found == {"a": None, "b": None, "c": "a", "d": "a", "e": "a", "f": "b"}
