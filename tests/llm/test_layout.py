import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martlake.llm import jobs, packing, sharding, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, docs_of, tmp_path):
    texts = [None, "", " ", "It's 3 o'clock\tnow here", "É Σίσυφος ΟΔΟΣ é á\nb", "<|endoftext|> x", "see <|endoftext|>here<|startoftext|>\n.", "# " * 700, "word " * 3000, "a"] * 3
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    files = token_files.write_token_files(docs_of(texts).repartition(5), TOKENIZER, str(tmp_path / "tokens"), length=64)
    found = token_files.read_token_files(files).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    assert [(r.start, r.n_tokens, r.ids_crc32) for r in found] == [
        (sum(map(len, ids[:k])), len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in enumerate(ids)]
    stream = []
    for file in files.orderBy("first_doc_id").collect():
        opened = token_files.SequenceFile(file.path)
        for k in range(-(-file.n_tokens // 64)):
            tokens, mask = opened[k]
            assert len(tokens) == 64
            stream += tokens[mask].tolist()
    assert stream == [x for doc in ids for x in doc]


def test_no_documents_give_no_token_files(spark, docs_of, tmp_path):
    files = token_files.write_token_files(docs_of(["a"]).limit(0), TOKENIZER, str(tmp_path / "tokens"))
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0


@pytest.mark.parametrize("texts", [[], ["a"], [None, "", *map(str, range(200)), *["same"] * 90, *[f"pair{k // 2}" for k in range(80)]]])
def test_shards_are_even_gapless_and_keep_copies_together(spark, docs_of, texts):
    docs = docs_of(texts or ["x"]).limit(len(texts))
    found = sharding.assign_shards(docs, 7).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for r in found:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    pairs = Counter((texts[r.doc_id], r.shard) for r in found if (texts[r.doc_id] or "").startswith("pair"))
    assert sum(n == 2 for n in pairs.values()) >= (36 if pairs else 0)


def test_shards_keep_most_copies_together_when_group_sizes_are_skewed(spark, docs_of):
    texts = [f"skew {k}" for k, n in enumerate([300] * 6 + [60] * 20 + [5] * 200) for _ in range(n)]
    shards = {}
    for r in sharding.assign_shards(docs_of(texts), 10).collect():
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 30


def test_each_piece_goes_to_the_tightest_compatible_bin():
    rng = random.Random(6)
    for trial in range(60):
        n, capacity = 80, 60
        lengths = np.array([rng.randint(0, 60 if trial % 2 else 25) for _ in range(n)])
        sources, clusters = [rng.choice([None, 0, 0, 0, 1, 2]) for _ in range(n)], [rng.choice([None, *range(25)]) for _ in range(n)]
        allowed = packing.pieces_per_bin(lengths, sources, capacity)
        bins, starts = packing.pack_pieces(lengths, sources, clusters, capacity)
        held = []
        for k in np.argsort(-lengths, kind="stable"):
            def takes(own):
                return (sum(lengths[own]) + lengths[k] <= capacity and (clusters[k] is None or clusters[k] not in [clusters[j] for j in own])
                        and (sources[k] is None or [sources[j] for j in own].count(sources[k]) < allowed[sources[k]]))
            used = [sum(lengths[own]) for own in held if takes(own)]
            if not used:
                held.append([])
            own = held[bins[k]]
            assert takes(own) and starts[k] == sum(lengths[own]) == max(used, default=0)
            own.append(k)


def test_a_source_with_a_third_of_the_documents_leaves_bins_full():
    rng = random.Random(7)
    lengths = np.array([int(min(8192, rng.lognormvariate(7, 1))) for _ in range(5000)])
    sources = ["hot" if rng.random() < 0.36 else f"s{rng.randrange(40)}" for _ in lengths]
    bins, _ = packing.pack_pieces(lengths, sources, list(range(len(lengths))), 8192)
    assert lengths.sum() >= 0.9 * 8192 * (bins.max() + 1)
    assert packing.pieces_per_bin(np.array([], np.int64), [], 8192) == {} and len(packing.pack_pieces(np.array([], np.int64), [], [], 8192)[0]) == 0


def test_packed_pieces_cover_every_text(spark, docs_of):
    texts = [None, "", "é" * 70, "a" * 100, "a" * 100, "b" * 101, *["c" * k for k in range(90)]]
    found = packing.pack(docs_of(texts), 100).collect()
    for k, text in enumerate(texts):
        own = sorted((r.piece_start, r.length) for r in found if r.doc_id == k)
        assert sum(n for _, n in own) == len((text or "").encode()) and own[0][0] == 0
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    spans = sorted((r.bin_id, r.bin_start, r.length) for r in found)
    assert all(a != b or s + n <= t for (a, s, n), (b, t, _) in zip(spans, spans[1:])) and all(s + n <= 100 for _, s, n in spans)


def test_pipeline_keeps_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, small)
        assert left.columns == docs.columns and 0.5 * docs.count() < left.count() <= docs.count()
    packed = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in left.select("doc_id").collect()}


def test_jobs_over_tables_with_nulls_and_repeats(spark, data_dir):
    odd = f"{data_dir}/odd"
    rows = {t: spark.read.parquet(f"{odd}/{t}.parquet").count() for t in ("documents", "embeddings", "pages")}
    for job, table in ((jobs.near_duplicate_documents, "documents"), (jobs.balanced_shards, "documents"), (jobs.token_index, "documents"),
                       (jobs.document_quality, "documents"), (jobs.near_duplicate_embeddings, "embeddings"), (jobs.main_text, "pages")):
        assert job(spark, odd).count() == rows[table], job.__name__
    for job in (jobs.license_notices, jobs.repeated_lines, jobs.benchmark_leaks, jobs.packed_sequences):
        assert job(spark, odd).count() > 0, job.__name__


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 10)
    encoder, asked = token_files.WordEncoder(TOKENIZER), []

    class Recorder:
        def __getattr__(self, name):
            return lambda words, **options: asked.extend(words) or getattr(tokenizer, name)(words, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Recorder()
    texts = [f"the rare{k} word" for k in range(40)]
    assert [encoder.encode(t).tolist() for t in texts] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert asked.count("the") == asked.count("word") == 1
