import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from martlake.llm import embeddings, linking, lines, simhash
from tests.llm.conftest import classes


def slow_fingerprint(text):
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in (text or "")).split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    votes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "One TWO", "a b c", "É é x  y\tZ", "the the the the the", "w " * 9000])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("size", [3, 4, 5])
def test_every_choice_of_shared_bytes_holds_an_indexed_set(size):
    sets = simhash.position_sets(5, size)
    assert all(any(set(s) <= set(shared) for s in sets) for shared in combinations(range(8), 5))


def test_simhash_components_match_brute_force(spark, docs_of, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(300)) for _ in range(4)]
    texts = [None, "", "x", "x"] + base
    for text in base:
        for _ in range(25):
            words = text.split()
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(300)] = "new"
            texts.append(" ".join(words))
    bits = [simhash.fingerprint(t) for t in texts]
    near = [(a, b) for a, b in combinations(range(len(texts)), 2) if (bits[a] ^ bits[b]).bit_count() <= 3]
    want = classes(near, range(len(texts)))
    docs = docs_of(texts)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == want and len(found) == len(texts)
    assert all(int(r.fingerprint, 16) == bits[r.doc_id] and len(r.fingerprint) == 16 for r in found)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r["item"]: r["component"] for r in linking.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 160)}


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[k % 6] + rng.normal(scale=0.25, size=8)).tolist() for k in range(120)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]], [0.0] * 8, [float("nan")] * 8, [1.0, None] + [0.0] * 6, None, [float("inf")] * 8, [1.0, 2.0], []]
    rows = [(k, v, None if k % 17 == 5 else k % 2) for k, v in enumerate(vectors)]

    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    near = []
    for (a, u, x), (b, v, y) in combinations(rows, 2):
        if x is not None and x == y and usable(u) and usable(v) and len(u) == len(v):
            if np.dot(u, v) / (np.linalg.norm(u) * np.linalg.norm(v)) >= 0.93:
                near.append((a, b))
    want = classes(near, range(len(rows)))
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(rows) and len(near) > 100
    assert {r.vec_id: r.n_links for r in found} == {k: sum(k in p for p in near) for k in range(len(rows))}
    assert {r.vec_id: r.component_id for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def shingles(line):
    line = line.strip().lower()
    return {line[k:k + 8] for k in range(max(1, len(line) - 7))}


def test_fuzzy_lines_match_brute_force(spark, docs_of, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK_ROWS", 6)
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefgh ijkl") for _ in range(120)) for _ in range(6)]

    def edited(line):
        k = rng.randrange(len(line))
        return line[:k] + rng.choice(["x", "yz", ""]) + line[k + 1:]

    texts = ["\n".join([edited(rng.choice(base)), "", rng.choice(["Et.", " et.", "é" * 30]), rng.choice(base).upper()]) for _ in range(25)]
    docs = docs_of([None, "", "\n\n", *texts])
    every = [(d, n, line) for d, t in enumerate([None, "", "\n\n", *texts]) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    near = [(a, b) for a, b in combinations(range(len(every)), 2)
            if len(shingles(every[a][2]) & shingles(every[b][2])) >= 0.8 * len(shingles(every[a][2]) | shingles(every[b][2]))]
    want = classes(near, range(len(every)))
    found = {(r.doc_id, r.line_no): r for r in lines.line_components(docs).collect()}
    assert set(found) == {e[:2] for e in every}
    assert {e[:2] for k, e in enumerate(every) if want[k] == k} == {place for place, r in found.items() if r.kept}
    groups = {(want[k], found[e[:2]].component_id) for k, e in enumerate(every)}
    assert len(groups) == len({a for a, _ in groups}) == len({b for _, b in groups})

    cleaned = lines.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    for row in cleaned.collect():
        text = [None, "", "\n\n", *texts][row.doc_id]
        left = text and "\n".join(x for n, x in enumerate(text.split("\n")) if (row.doc_id, n) not in found or found[row.doc_id, n].kept)
        assert row.text == left and row.n_chars == (len(left) if text is not None else None)


def test_empty_tables(spark, docs_of):
    docs = docs_of(["a"]).limit(0)
    assert simhash.near_duplicates(docs).count() == 0 and lines.line_components(docs).count() == 0
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
