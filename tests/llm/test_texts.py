import html
import random

import numpy as np
import pytest

import corpus_pipeline
from martlake.llm import decontaminate, licenses, quality


def slow_edits(item, text):
    """The least edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_leaks_match_brute_force(spark, docs_of):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(60)]
    items = [" ".join(rng.choice(words) for _ in range(n)) for n in (12, 20, 40, 60)] + ["short", ""]
    texts = [None, "", "tiny"]
    for k in range(60):
        inner = list(rng.choice(items[:4]))
        for _ in range(rng.choice([0, 0, 1, 3, 6, 12])):
            inner[rng.randrange(len(inner))] = rng.choice(["", "x", "yy"])
        around = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))) for _ in range(2)]
        texts.append(around[0] + " " + "".join(inner).upper() + "\n" + around[1])
    benchmark = spark.createDataFrame([*enumerate(items), (None, "null"), (9, None)], "item_id long, text string")
    docs = docs_of(texts)
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    whole = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items[:4])
             if slow_edits(item, decontaminate.normal(t)) <= min(int(0.05 * len(item)), (len(item) - 8) // 8)}
    parts = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items[:4]) if (d, i) not in whole and len(item) > 64
             and any(slow_edits(item[k:k + 64], decontaminate.normal(t)) <= 3 for k in {*range(0, len(item) - 64, 8), len(item) - 64})}
    want = whole | parts
    assert found == want and 15 < len(whole) < 60 and parts
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_a_passage_found_twice_has_its_places():
    item = "the quick brown fox jumps over the lazy dog again and again"
    index = decontaminate.ItemIndex([(5, item)], 0.05)
    text = f"{item} some words between them that differ {item.replace('quick', 'quiet')}"
    found = index.matches(text)
    assert [(m["item_id"], m["edits"]) for m in found] == [(5, 0), (5, 2)]
    assert text[found[0]["start"]:found[0]["end"]] == item


def test_parts_of_an_item_have_their_places():
    lines = ["the first line of this question tells at length what is given, and by whom", "a line between them that gets lost",
             "the last line asks how many of the apples are left when all have eaten, and why"]
    index = decontaminate.ItemIndex([(5, "\n".join(lines))], 0.05)
    text = f"words before {lines[0]} other words {lines[2]} words after"
    found = index.matches(text)
    assert [m["item_id"] for m in found] == [5, 5]
    for m, line in zip(found, (lines[0], lines[2])):
        assert abs(m["start"] - text.index(line)) <= 8 and abs(m["end"] - text.index(line) - len(line)) <= 8 and m["edits"] <= 6
    assert index.matches(lines[0][:50]) == []


def test_an_item_that_two_documents_share_is_found_after_line_deduplication(spark, docs_of, tmp_path):
    item = ("Three friends share a basket of forty apples on their way to the market in town.\n"
            "Each of them eats two apples before noon and gives one to a stranger.\n"
            "How many apples are left in the basket when they come to the market at last?")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs_of([f"An old book of sums has this one: {item} The answer is at the end.", "Rain fell on the hills all week, and nobody went out.",
                    f"We met at school and were asked: {item} Nobody knew, so we went home and slept until the next day."])
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, str(tmp_path))
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {0, 1, 2} and "gives one to a stranger" not in left[2]
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [1]


def test_patience_alignment_is_ascending_and_exact_on_equal_words():
    rng = random.Random(4)
    for _ in range(200):
        text, template = ([rng.choice("abcdefghij") for _ in range(rng.randint(0, 14))] for _ in range(2))
        pairs = licenses.patience_align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert len(licenses.patience_align(text, text)) == len(text)


def test_license_notices(spark, docs_of):
    mit = licenses.TEMPLATES["MIT-text"]
    texts = [None, "", "nothing here, all rights to be reserved", "Some words. LICENSED under the\nApache License,  Version 2.0. More.",
             "All rights reserved. All rights reserved. x All rights reserved", "intro " * 50 + mit.replace("free of charge", "for free") + " end" * 50,
             "This work is licensed under the GNU General Public License, version 3."]
    found = [(r.doc_id, r.license, r.start_word) for r in licenses.license_notices(docs_of(texts)).orderBy("doc_id", "start_word").collect()]
    assert found == [(3, "Apache-2.0", 2), (4, "all-rights-reserved", 0), (4, "all-rights-reserved", 3), (4, "all-rights-reserved", 7), (5, "MIT-text", 50), (6, "GPL-3.0", 0)]


# Made-up pages in the shapes that real sites use.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><a href="/">Home</a></header><nav><ul><li>Menu</li></ul></nav><!-- <p>old</p> --><div class="cookie-notice">We use cookies</div>
<article><h1>Big &amp; news</h1><p><b>First   line<br>goes&nbsp;on<p>Second <i>p</i>art &#233;<script>var a="</p><p>no";</script></p>
<div class="ad">Buy</div><aside>Related</aside><form><input name=q><p>Search</p></form><ul><li>one<li>two</ul>
<section id="comments"><p>Great post</p></section></article><div class='sidebar'><p>Side</p></div><footer>&copy; us</footer>"""


def test_notices_of_common_licenses_are_told_apart():
    templates = [licenses.Template(n, w, 0.9) for n, w in licenses.TEMPLATES.items()]
    for name in ("Apache-2.0-text", "GPL-2.0-text", "GPL-3.0-text", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense"):
        words = licenses.TEMPLATES[name].split()
        comment = "\n".join("# " + " ".join(words[k:k + 9]) for k in range(0, len(words), 9))
        found = licenses.notices(f"# Some tool, by its authors\n{comment}\nimport os\n", templates)
        assert [n[0] for n in found] == [name]


def test_quality_scores_separate_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    found = quality.score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 50 and np.mean([r.predicted == r.quality for r in found]) >= 0.95
    assert quality.score_quality(docs, labels).count() == docs.count()


def test_quality_without_both_labels(spark, docs_of):
    docs = docs_of([None, "", "a b", "c " * 5000])
    for labels in ([], [(0, 1), (2, 1)], [(0, None), (1, 7)]):
        scores = [r.score for r in quality.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()]
        assert len(scores) == 4 and all(0 < s < 1 for s in scores)
