"""Aligned tokens against whole texts and plain loops, on invented texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wharf.llm import token_alignment


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.read_models(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def invented_texts():
    rng = random.Random(5)
    signs = ["a", "b", " ", "  ", "the", "tion", "\n", "\t", "é", "中", "😀", "'s", "12", "!?", "\r\n", "ing ", "<|endoftext|>", "</s>", "\xa0", "\x00"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]
    return texts + [None, "", " ", "   ", "a ", " a  ", "x▁y", "▁", "a" * 20_000, "the end of it", "the end of it", "ab" * 40 + " the end"]


def plain_groups(library, aligner, text):
    """Groups of a whole text as lists of ids, by walking over the offsets."""
    if not text:
        return []
    sides = []
    for ids, table in ((library.encode(" " + text, add_special_tokens=False).ids, aligner.bytes_a), (aligner.b.encode(text), aligner.bytes_b)):
        if b"".join(table[i] for i in ids) != f" {text}".encode():
            return []
        end, ends = 0, {}
        for i in ids:
            end += len(table[i])
            ends[end] = i
        sides.append(ends)
    groups, common = [([], [])], sides[0].keys() & sides[1].keys()
    for end in sorted(sides[0].keys() | sides[1].keys()):
        for side, ends in zip(groups[-1], sides):
            if end in ends:
                side.append(ends[end])
        if end in common:
            groups.append(([], []))
    return groups[:-1]


def test_counts_equal_plain_loops(spark, models):
    aligner, texts = token_alignment.Aligner(*models), invented_texts()
    library = Tokenizer.from_str(models[0])
    library.encode_special_tokens = True
    groups = [plain_groups(library, aligner, t) for t in texts]
    links = [Counter() for _ in texts]
    for k, found in enumerate(groups):
        for a, b in found:
            for (x, m), (y, n) in ((p, q) for p in Counter(a).items() for q in Counter(b).items()):
                links[k][x, y] += m * n
    documents, most = Counter(p for c in links for p in c), defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = []
    for k, found in enumerate(groups):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        expected.append((k, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), links[k].total(),
                         sum(n for p, n in links[k].items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in links[k].items()),
                         hashlib.sha256(text.encode()).hexdigest() if text else ""))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    assert sorted(map(tuple, token_alignment.link_counts(docs, models).collect())) == expected
    written = {r["doc_id"]: r["groups"] for r in token_alignment.align_texts(docs, models).collect()}
    assert [hashlib.sha256(written[k].encode()).hexdigest() if written[k] else "" for k in range(len(texts))] == [e[-1] for e in expected]


def test_small_blocks_count_like_large_ones(models, monkeypatch):
    import numpy as np

    aligner = token_alignment.Aligner(*models)
    rng, units = random.Random(6), ["the", "end", "ation", "ab", "éé"]
    aligned = aligner.align(units)
    rows = [np.array(rng.choices(range(5), k=rng.randint(0, 9)), np.int32) for _ in range(50)]
    pairs, links = np.unique(aligned.pairs, return_inverse=True)
    whole = token_alignment.count_holders(rows, aligned.starts, links, pairs.size)
    monkeypatch.setattr(token_alignment, "COUNTED_UNITS", 7)
    assert whole.tolist() == token_alignment.count_holders(rows, aligned.starts, links, pairs.size).tolist()
    assert whole.tolist() == [sum(any(p in aligned.pairs[aligned.starts[u]: aligned.starts[u + 1]] for u in row) for row in rows) for p in pairs]


def test_empty_tables_null_keys_and_clashing_names(spark, models):
    docs = spark.createDataFrame([(None, "a b", 1), (2, "a b", 1), (2, "a b", 1)], "doc_id int, text string, n_a int")
    rows = token_alignment.link_counts(docs, models)
    assert sorted((str(r["doc_id"]), r["n_a"], r["count_sum"]) for r in rows.collect()) == [("2", 2, 6), ("2", 2, 6), ("None", 2, 6)]
    assert rows.schema["doc_id"].dataType.simpleString() == "int"
    assert token_alignment.link_counts(docs.limit(0), models).count() == 0
