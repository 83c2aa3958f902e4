"""URL lists, web archives, vector search, sharding, packing and token counts."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquaspark.llm import packing, sharding, token_counts, url_filter, vector_search, warc
from aquaspark.llm.queries import URL_RULES, tokenizer_file


def plain_verdict(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut].translate({c: c + 32 for c in range(65, 91)}), rest[cut:].partition("?")[0].partition("#")[0]
    fits = [(len(r), r, v) for r, v in URL_RULES if path.startswith("/" + r.partition("/")[2]) and f".{host}".endswith("." + r.partition("/")[0])]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules(spark, base):
    urls = [None, "", "x", "a://", "http://NET/", "http://a.net", "http://a.net/", "http://xnet/", "http://example.net/en/1?x#y", "http://example.net/en",
            "http://b.example.net/en/://", "http://example.com/de/", "http://É.example.com/de/", "http://a.org/fr/#", "http://a.org?/fr/", "http://.net/", "http://a.net:80/"]
    urls += [r.url for r in spark.read.parquet(f"{base}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_hosts_of_very_many_labels(spark):
    urls = {1: "http://" + "a." * 10_000 + "example.net/en/x", 2: "http://" + "." * 10_000, 3: "http://" + "b" * 20_000 + ".org/fr/"}
    got = url_filter.judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: plain_verdict(u) for i, u in urls.items()}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("hash"), "id")
    cascade = url_filter.build_cascade(keys.where("id % 7 = 0").select("hash"), keys.select("hash"))
    rows = keys.toPandas()
    assert len(cascade.levels) > 1
    assert (cascade.contains(rows["hash"].to_numpy()) == (rows["id"] % 7 == 0)).all()


def test_archive_round_trip(spark, tmp_path):
    rng = random.Random(4)
    long = "".join(rng.choice("abc\r\n é") for _ in range(90_000))
    html = {1: None, 2: "", 3: "short", 4: "short", 5: long, 6: "x" * 1000, 7: "x" * 1000, 8: "x" * 999, 9: "x" * 999, 10: "WARC/1.1\r\n\r\n" * 90, 11: long}
    pages = spark.createDataFrame([(k, "http://a/\r\nb" if k % 2 else None, v) for k, v in html.items()], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"), segment_bytes=5000)
    got = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    for k, text in html.items():
        raw = (text or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert got[k].refers_to == {5: 11, 6: 7}.get(k)
        assert got[k].payload is None if k in (5, 6) else bytes(got[k].payload) == raw


def test_archives_from_elsewhere(spark, tmp_path):
    import base64
    import gzip

    # A made-up archive as other tools write them.
    http = b"HTTP/1.1 200 OK\r\nContent-Type:text/html\r\n\r\n"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    records = [({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:1>"}, b"software: x"), ({"WARC-Type": "request", "WARC-Record-ID": "<urn:2>"}, b"GET / HTTP/1.1\r\n\r\n"),
               ({"WARC-Type": "response", "WARC-Record-ID": "<urn:3>", "WARC-Payload-Digest": sha1}, http + b"hello"),
               ({"WARC-Type": "response", "WARC-Record-ID": "<urn:4>", "WARC-Payload-Digest": "md5:00"}, http + b"bye"),
               ({"WARC-Type": "response", "WARC-Record-ID": "<urn:5>"}, b"20200101 example.org 10.0.0.1"),
               ({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:6>"}, b"")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(warc.record(h, block) + b"\r\n\r\n") for h, block in records))
    got = sorted(((r.record_type, r.payload and bytes(r.payload), r.payload_bytes, r.page_id) for r in warc.read_archive(spark, str(tmp_path)).collect()), key=str)
    assert got == [("response", b"20200101 example.org 10.0.0.1", 29, None), ("response", b"bye", 3, None), ("response", b"hello", 5, None), ("revisit", None, None, None)]


def test_broken_framing_is_refused():
    assert warc.unchunked(warc.chunked(b"abc" * 9000)) == b"abc" * 9000
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")


@pytest.mark.parametrize("block_queries", [2048, 7])
def test_nearest_vectors_equal_brute_force(spark, block_queries):
    rng = np.random.default_rng(1)
    rows = {i: [float(x) for x in v] for i, v in enumerate(rng.normal(size=(400, 13)).astype(np.float32))}
    rows |= {400: rows[0], 401: rows[0], 402: None, 403: [None] * 13, 404: [float("nan")] * 13, 405: [float("inf")] * 13, 410: [], 420: [1.0, 2.0], 421: [3.0, 1.0]}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows.items() if v and all(x is not None and np.isfinite(x) for x in v)}
    want = {(q, rank, i, s) for q, v in whole.items() if q % 20 == 0
            for rank, (s, i) in enumerate(sorted(((int(v @ w), i) for i, w in whole.items() if i != q and len(w) == len(v)), key=lambda x: (-x[0], x[1]))[:10], 1)}
    got = vector_search.top_k(table, F.col("vec_id") % 20 == 0, block_queries=block_queries).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want


def test_shards(spark):
    rows = [(i, "é" * (i % 50)) for i in range(3000)] + [(3000, None), (5, "again"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    got = sharding.shard_documents(docs).collect()
    assert len(got) == len(rows)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(24))
    assert 60 < sum(r.grown_shard == 24 for r in got) < 180
    by_id = {r.doc_id: r for r in got if r.doc_id != 5}
    assert (by_id[7]["size"], by_id[7].text_crc32, by_id[3000]["size"]) == (22, zlib.crc32(("é" * 7).encode()), 8)
    heavy = spark.range(6000).select(sharding.shard_of(F.col("id"), [1.0, 2.0]).alias("s")).where("s = 1").count()
    assert 3800 < heavy < 4200


def test_slots_over_several_ranges(spark):
    rows = sharding.with_slots(spark.range(1000).select("id", (F.col("id") % 3).alias("shard")), "id", rows_a_range=10).collect()
    for s in range(3):
        own = sorted(r.slot for r in rows if r.shard == s)
        assert own == list(range(len(own)))


PARTS = ["\u0958", "\u09dc", "\u0958.", "\u09dc,", " ", "\n", "the", "a", "  ", "É", "é", "\t", "'s", "<s>", "▁", "<|endoftext|>", "ΑΣ", "x1", ".", ",", "...", "!", "\0", "THE", "\x1c", "\xa0", "İ", "中", "\u0301", " \n"]


def random_texts(n):
    rng = random.Random(6)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9))) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    file = tokenizer_file("piece_bpe_32k.model")
    words = token_counts.word_tokens(file)
    texts = [*random_texts(3000), "word " * 50_000]
    assert [words.count(t) for t in texts] == [len(ids) for ids in words.model.encode(texts)]
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "é a"), (3, "é a")], "doc_id long, text string")
    got = sorted(map(tuple, token_counts.count_tokens(rows, file).collect()))
    assert got[:2] == [(1, 0, 0, False), (2, 0, 0, False)] and got[2] == got[3] and got[2][1] == 4


def test_packing(spark):
    file = tokenizer_file("word_bpe_49k.json")
    ids = packing.word_ids(file)
    texts = random_texts(3000)
    assert [np.frombuffer(ids.encode(t), "<u4").tolist() for t in texts] == [ids.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    rng = random.Random(7)
    rows = [(i, "word " * rng.randint(0, 900)) for i in range(300)] + [(300, None), (301, "word " * 9000), (5, "x"), (5, "x")]
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), file)
    got = packing.pack_pieces(pieces, block_pieces=100).collect()
    assert len(got) == pieces.count() and [(r.start, r.length) for r in sorted(got, key=lambda r: r.piece) if r.doc_id == 301] == [(0, 4096), (4096, 4096), (8192, 809)]
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(r.length for r in got) // 4096) + 6
    assert packing.pack_pieces(pieces.where("false")).count() == 0


def test_tokenizer_folder_is_given():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_other_tokenizers_encode_whole_texts(tmp_path):
    import json

    rules = json.load(open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8"))
    rules["normalizer"]["normalizers"].pop()
    (tmp_path / "cased.json").write_text(json.dumps(rules), encoding="utf-8")
    ids = packing.WordIds(str(tmp_path / "cased.json"))
    assert not ids.apart
    assert np.frombuffer(ids.encode("Some Words, here."), "<u4").tolist() == ids.tokenizer.encode("Some Words, here.", add_special_tokens=False).ids


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    results = [url_filter.judge_urls(pages, rules), warc.archive_pages(pages), sharding.shard_documents(docs), token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")),
               packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")), vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)]
    assert [df.count() for df in results] == [0] * len(results)
