"""Stages of corpus preparation keep columns that are named like their own ones, and stay quick on odd texts."""

import time

from pyspark.sql import functions as F

from martlake.llm import decontaminate, lines


def test_columns_named_like_internal_ones_stay(spark, docs_of):
    line = "one line of seven words that repeats itself"
    docs = docs_of([f"{line}\nfirst", f"{line}\nsecond", None, ""]).withColumns(
        {"gone_lines": F.lit(1), "gone_doc_id": F.lit(2), "benchmark_matches": F.lit("mine")})
    found = lines.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.gone_lines, r.gone_doc_id) for r in found.collect()) == [
        (0, f"{line}\nfirst", 1, 2), (1, "second", 1, 2), (2, None, 1, 2), (3, "", 1, 2)]
    benchmark = spark.createDataFrame([(7, "the word second stands in this item alone"), (8, f"{line} first")], "item_id long, text string")
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted((r.doc_id, r.benchmark_matches) for r in left.where("doc_id <> 1").collect()) == [(2, "mine"), (3, "mine")]


def test_long_rows_of_one_character_are_quick():
    index = decontaminate.ItemIndex([(1, "fill in: " + "_" * 60), (2, "_" * 300)], 0.05)
    start = time.monotonic()
    found = index.matches("x" * 50 + " fill in: " + "_" * 200_000)
    assert {m["item_id"] for m in found} == {1, 2} and found[0]["start"] == 51 and time.monotonic() - start < 60
