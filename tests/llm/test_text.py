"""Near duplicates, repeated passages, benchmark leaks and quality, on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aquaspark.llm import decontaminate, jaccard_join, quality, repeated_text
from aquaspark.llm.tables import written
from tests.llm import brute

ODD = [(900, None), (901, ""), (902, "A b"), (903, "a B"), (904, " \n"), (905, "a b c d e"), (906, "a b c d e f")]


def frame(spark, rows):
    """With columns that a careless join would clash with."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n": F.lit(1), "key": F.lit("x"), "component": F.lit(2)}).repartition(3)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(f"c{p}w{k}" for k in range(40)) for p in range(3)]
    rows = list(ODD)
    for i in range(250):
        own = " ".join(f"u{i}x{k}" for k in range(rng.randint(0, 14)))
        rows.append((i, f"{base[i % 3]} {own}" if i % 2 else f"{own} {base[i % 3].upper()}"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame(spark, rows)).collect()}
    assert got == brute.near_duplicates(rows)


@pytest.mark.parametrize("most_rows", [10_000, 10])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, most_rows):
    monkeypatch.setattr(repeated_text, "MOST_ROWS", most_rows)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(n) for n in (500, 700, 399, 400)]
    rows = [(i, text(rng.randint(0, 300)) + rng.choice(passages)[rng.randint(0, 60):] + text(rng.randint(0, 300))) for i in range(60)]
    rows += [(400, None), (401, ""), (402, "a" * 2000), (403, "ab" * 600), (404, "z" * 400), (405, text(900)), (406, passages[3]), (406, passages[3])]
    got = repeated_text.remove_repeats(frame(spark, rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == brute.without_repeats(rows, 400)


def test_repeats_are_cut_from_the_documents(spark):
    shared = "".join(random.Random(1).choice("abcdefgh ") for _ in range(450))
    docs = frame(spark, [(1, "one " + shared), (2, shared + " two"), (3, "three"), (4, None)])
    got = repeated_text.without_repeats(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: "one ", 2: " two", 3: "three", 4: None}


def test_repeats_of_over_fifty_words_are_cut(spark):
    rng = random.Random(6)
    text = lambda n, size=5: " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(size)) for _ in range(n))
    tiny, usual, short, line, unspaced = text(51, 1), text(51), text(50), text(30), text(1, 420)
    own = [text(40) for _ in range(12)]
    pairs = [(f"{own[0]}\n{tiny}\n{own[1]}", f"{own[0]}\n\n{own[1]}"), (f"“{tiny}” {own[2]}", f"“” {own[2]}"), (f"{own[3]}\n{usual}", f"{own[3]}\n"), (f"({usual})\n{own[4]}", f"()\n{own[4]}"),
             *[(f"{own[k]}\n{short}\n{own[k + 1]}",) * 2 for k in (5, 7)], (f"!{unspaced}?", "!?"), (f"-{unspaced}.", "-."),
             # Two short passages side by side are not a long one.
             (f"{line}+{short}", f"{line}+{short}"), (f"{own[9]} {line}", f"{own[9]} {line}")]
    docs = spark.createDataFrame([(k, a, len(a)) for k, (a, _) in enumerate(pairs)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text.split(), r.n_chars - len(r.text)) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {k: (b.split(), 0) for k, (_, b) in enumerate(pairs)}


def test_one_row_stays_of_each_group_of_copies(spark):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(90))
    a, b, c, d, e, f = (text() for _ in range(6))
    rows = [(1, a), (1, a), (1, a), (2, b), (2, c), (3, c + " end"), (None, d), (None, d), (None, d + " end"), (None, e), (4, e + " end"), (5, f),
            (6, None), (6, None), (None, None), (7, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(4)
    left = written(corpus_pipeline.drop_near_duplicates(spark, docs, ""), "copies")
    assert left.columns == docs.columns
    got = [(r.doc_id, r.text) for r in left.collect()]
    assert len([t for _, t in got if t in (d, d + " end")]) == 1
    whole = {(1, a), (2, b), (2, c), (4, e + " end"), (5, f), (6, None), (None, None), (7, "")}
    assert sorted(map(str, (x for x in got if x[1] not in (d, d + " end")))) == sorted(map(str, whole))
    # The next stages lose no text, since no copy is left.
    cut = written(corpus_pipeline.cut_repeats(spark, left, ""), "copies")
    assert sorted(map(str, ((r.doc_id, r.text) for r in cut.collect()))) == sorted(map(str, got))
    benchmark = spark.createDataFrame([(1, f[:200])], "item_id long, text string")
    clean = decontaminate.without_leaks(cut, benchmark)
    assert sorted(map(str, ((r.doc_id, r.text) for r in clean.collect()))) == sorted(map(str, (x for x in got if x[0] != 5)))


def test_benchmark_leaks(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, text(30) + ". " + text(6) + ".") for k in range(20)] + [(98, None), (99, " ")]
    reworded = items[1][1].split()
    reworded[3] = reworded[11] = reworded[17] = reworded[23] = "other"
    docs = [(k, text(200)) for k in range(100)]
    docs += [(200, text(50) + " " + items[0][1].upper() + " " + text(50)), (201, text(70) + " " + " ".join(reworded)), (202, None), (203, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(200, 0), (201, 1)}
    kept = {r.doc_id for r in decontaminate.without_leaks(frame(spark, docs), benchmark).collect()}
    assert kept == {i for i, _ in docs} - {200, 201}


def test_leaks_of_many_items_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(4, 8))) for _ in range(6000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, text(rng.randint(10, 50)) + ". " + text(6) + ".") for k in range(1500)]
    docs = [(k, text(120)) for k in range(100)]
    for k, item in items[::5]:
        own = item.split()
        for at in rng.sample(range(len(own) - 6), len(own) * (k % 4) // 10):
            own[at] = "other"
        docs.append((1000 + k, f"{text(rng.randint(0, 60))} {' '.join(own)} {text(rng.randint(0, 60))}"))
    want = brute.leaks(docs, items)
    assert len(want) >= 290
    got = decontaminate.find_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_leaks_of_long_items(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(6000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, text(n) + ".") for k, n in enumerate((20, 41, 130, 200, 400, 1000, 3000))]
    docs = [(k, text(120)) for k in range(50)] + [(100 + k, f"{text(33)} {item} {text(47)}") for k, item in items]
    # Half of an item is not the item.
    docs += [(200 + k, item[:len(item) // 2]) for k, item in items]
    got = decontaminate.find_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(100 + k, k) for k, _ in items]


def test_quality_on_held_out_labels(spark, base):
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "x" * 200_000)], "doc_id long, text string")
    got = quality.score_documents(docs.select("doc_id", "text").union(odd), labels)
    assert got.where("score is null or score not between 0 and 1").count() == 0
    assert got.count() == docs.count() + 3
    right = got.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_empty_documents(spark):
    none = frame(spark, ODD).where("false")
    assert jaccard_join.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0


def test_quality_without_enough_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (2, "more")], "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert [(r.score, r.predicted) for r in quality.score_documents(docs, labels).collect()] == [(0.5, 0)] * 3
    assert quality.good_documents(docs, labels).count() == 3
    assert quality.score_documents(docs.where("false"), labels).count() == quality.good_documents(docs.where("false"), labels).count() == 0


def test_the_whole_pipeline_on_nothing(spark, tmp_path):
    for name, columns in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
