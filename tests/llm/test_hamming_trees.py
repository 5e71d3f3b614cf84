"""Fingerprints of word runs and the groups of near ones, against plain Python on invented rows."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from wharf.llm import hamming_trees as trees


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if runs else 0


def plain_groups(prints, radius=3):
    group = list(range(len(prints)))
    for b in range(len(prints)):
        for a in range(b):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def flipped(rng, value, bits):
    return value ^ sum(1 << k for k in rng.sample(range(64), bits))


signed = lambda x: x - (1 << 64) if x >> 63 else x


def test_fingerprints_are_votes_of_shingles():
    rng = random.Random(1)
    texts = ["", None, " \n", "One", "one TWO", "É é A", " ".join(rng.choices(["Ab", "cd", "é", "中 文"], k=70_000))]
    texts += [" ".join(rng.choices(["x", "Y", "zz\n", "É"], k=rng.randint(1, 30))) for _ in range(100)]
    assert [trees.fingerprint(None if t is None else t.encode()) for t in texts] == [signed(plain_fingerprint(t)) for t in texts]


def test_a_forest_groups_like_brute_force():
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    shards = [[rng.getrandbits(64)], [flipped(rng, centre, rng.randint(0, 7)) for _ in range(300)],
              [flipped(rng, rng.choice([centre, ~centre & (1 << 64) - 1]), rng.randint(0, 5)) for _ in range(200)]]
    shards = [sorted(set(s)) for s in shards]
    prints = np.array([p for s in shards for p in s], np.uint64)
    forest = trees.Forest(np.repeat(np.arange(3), [len(s) for s in shards]), prints)
    expected, start = [], 0
    for shard in shards:
        expected += [start + g for g in plain_groups(shard)]
        start += len(shard)
    assert forest.groups(3).tolist() == expected


def test_links_join_all_near_fingerprints_however_shards_are_sliced(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({flipped(rng, c, rng.randint(0, 4)) for c in centres for _ in range(12)} | {flipped(rng, centres[0], rng.randint(0, 6)) for _ in range(300)})
    expected = plain_groups(prints)
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long").repartition(5)
    for size in (trees.SLICE, 20):
        links = [(r["a"], r["b"]) for r in trees.find_links(frame, slice_size=size).collect()]
        place, group = {signed(p): k for k, p in enumerate(prints)}, np.arange(len(prints))
        trees.unite(group, np.array([place[a] for a, _ in links]), np.array([place[b] for _, b in links]))
        assert group.tolist() == expected


def test_components_carry_their_smallest_id(spark):
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:200]).upper() + "\n" + " ".join(words[200:]), "other text here", None, "", " "]
    docs = spark.createDataFrame([(9 - i, t, "x") for i, t in enumerate(texts)] + [(None, "lonely words stand here", "y"), (9, texts[0], "x")],
                                 "doc_id long, text string, fingerprint string")
    rows = sorted(((r["doc_id"], r["component_id"]) for r in trees.near_groups(docs).collect()), key=str)
    assert rows == sorted([(9, 7), (9, 7), (8, 7), (7, 7), (6, 6), (5, 3), (4, 3), (3, 3), (None, None)], key=str)
    assert trees.near_groups(docs.limit(0)).count() == 0
    first = trees.add_fingerprints(docs.where("doc_id = 8")).select(F.typeof("fingerprint"), "text").first()
    assert first[0] == "bigint" and first[1] == texts[1]
