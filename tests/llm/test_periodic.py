import hashlib
import random

import pytest

from martlake.llm import periodic


def slow_runs(words, least):
    """Every lag compared word by word."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[lag:])] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                if k + lag - start >= max(least, 2 * lag):
                    found.setdefault((start, k + lag), lag)
                start = k + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


@pytest.mark.parametrize("least", [4, 7, 12])
def test_runs_equal_those_of_a_comparison_at_every_lag(least):
    rng = random.Random(least)
    for _ in range(1200):
        n = rng.randint(0, 130)
        words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(n)]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(n + 1), rng.randint(1, 40)
            for k in range(start + period, rng.randint(start, n)):
                words[k] = words[k - period]
        assert periodic.find_runs(words, least) == slow_runs(words, least)


def test_long_repetitive_texts_are_quick():
    for words, runs in ((["a"] * 200_000, [(0, 200_000, 1)]), ((["a", "b"] * 50 + ["c"]) * 1000, 1001)):
        found = periodic.find_runs(words)
        assert found == runs if isinstance(runs, list) else len(found) == runs


def test_texts_without_their_repeats(spark, docs_of):
    texts = [None, "", " \t", "one two", "x " * 12, "x " * 11, "a\tb\x0bc d " * 5 + "é end", "x " * 12]
    found = {r.doc_id: r for r in periodic.periodic_runs(docs_of(texts)).collect()}
    assert [found[k].collapsed for k in range(8)] == ["", "", "", "one two", "x", "x " * 10 + "x", "a b c d é end", "x"]
    assert [[tuple(r) for r in found[k].runs] for k in (3, 4, 6)] == [[], [(0, 12, 1)], [(0, 20, 4)]]
    digests = {r.doc_id: r for r in periodic.run_digests(periodic.periodic_runs(docs_of(texts))).collect()}
    assert tuple(digests[6])[1:6] == (1, 0, 20, 4, 5000) and tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert digests[6].runs_sha256 == hashlib.sha256(b"0,20,4\n").hexdigest()
    assert digests[0].runs_sha256 == digests[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents_give_no_runs(docs_of):
    assert periodic.periodic_runs(docs_of(["a"]).limit(0)).count() == 0
