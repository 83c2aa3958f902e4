"""Merkle manifests, secret scans and conversation repair. All documents, credentials and chat turns here are made up for the test."""

import functools
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from aquaspark.llm import conversations, merkle, secret_scan


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root over the nodes, and each node's siblings on the way there as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 16
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 16])))
        at = [i // 16 for i in at]
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_manifest_equals_plain_trees(spark):
    sizes = {None: 3, "": 1, "a": 17, "ä": 256, "b": 257, "big": 4400, "z": 16}
    rows = [(i, source, "en" if i % 3 else None, i if i % 5 else None, f"Text {i}" if i % 7 else None) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, None, None), (5, "a", "x", 1, "again"), (5, "a", "x", 1, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumns(
        {"root": F.lit("clash"), "tree": F.lit(1), "at": F.lit(2), "n": F.lit(3), "copied": F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text"))})
    want, subroots, below = [], [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted(((r[0] is not None, r[0] or 0, leaf(*r)), r) for r in rows if r[1] == source)
        subroot, paths = tree([key[2] for key, _ in leaves])
        subroots.append(subroot)
        below.append([(r[0], key[2], subroot, path) for (key, r), path in zip(leaves, paths)])
    root, tops = tree(subroots)
    for leaves, top in zip(below, tops):
        want += [(i, own, subroot, root, sha("".join(a + b for a, b in path + top)), i != 7) for i, own, subroot, path in leaves]
    got = merkle.verify_copy(docs.repartition(5), "copied").collect()
    by_text = lambda rows: sorted(rows, key=str)
    # Document 7 of each source has a text in null or in other letters.
    assert by_text((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified or (r.doc_id == 7 and r.folded_root == root)) for r in got) == by_text(
        (*w[:5], w[5] or w[1] in {leaf(*r) for r in rows if r[0] == 7 and r[4] is None}) for w in want)
    assert sum(not r.verified for r in got) == len([r for r in rows if r[0] == 7 and r[4]])


def test_manifest_of_little(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "x" * 300_000)], "doc_id long, source string, lang string, n_chars long, text string")
    one = merkle.build_manifest(docs).first()
    assert one.leaf == one.subroot == one.root == leaf(1, "s", "en", 1, "x" * 300_000) and one.path == []
    assert merkle.build_manifest(docs.where("false")).count() == 0


LIMITS = {"assign": 6, "access": 20, "hex": 24}
FORMS = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
         "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+")}


def plain_secrets(text):
    found = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in form.finditer(text) if len(m[2] if kind == "assign" else m[0]) >= LIMITS[kind]]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def ratios(spark, base):
    return secret_scan.train(secret_scan.labelled_samples(spark.read.parquet(f"{base}/documents.parquet")))


def test_secrets_of_known_form(spark, base, ratios):
    rng = random.Random(3)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "ſecret", "toKen", "=", ":", " ", "  ", '"', "'", "\n", "abc", "abcdef", "x.y-z/w=", "é", "😀", "AKIA", "AKIA" + "Q7" * 8, "0f" * 12, "0f" * 11, "g", "A" * 16]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    texts += [None, "", "token=token = \"abcdefgh\"", "a" * 200_000, "token=abcdef " * 3000]
    texts += [r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("secrets", F.lit("clash")).repartition(8)
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs, ratios).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in got[i].secrets if s.kind != "random"] == plain_secrets(text or ""), text
        assert all((text or "")[s.start:s.end] == s.value for s in got[i].secrets)


def test_models_tell_random_strings_from_names(spark, ratios):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(rng.randint(24, 50))) for _ in range(300)]
    names = ["theInternationalDocumentationOfOrganisation", "max_number_of_connections_per_thread", "the/other/documents/and/then/some", "CONNECTION_ENTER_INTERESTING_ONE",
             "donaudampfschifffahrtsgesellschaft", "-" * 60, "=" * 40]
    docs = spark.createDataFrame([(k, f"see {t} there") for k, t in enumerate(keys + names)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in secret_scan.find_secrets(docs, ratios).collect()}
    caught = sum(found[k] == [(4, 4 + len(t), "random")] for k, t in enumerate(keys))
    assert caught > 290
    assert not any(found[len(keys) + k] for k in range(len(names)))


def test_secrets_of_nothing(spark, ratios):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "token=abcdef")], "doc_id long, text string")
    none = sha("")
    got = sorted(map(tuple, secret_scan.count_secrets(docs, ratios).collect()), key=str)
    assert got == [(1, 0, 0, 0, none, ""), (1, 0, 0, 0, none, ""), (None, 1, 0, 0, sha("assign:0:12"), "assign:0:12")]
    assert secret_scan.count_secrets(docs.where("false"), ratios).count() == 0
    # Without samples both models are even and find nothing more.
    assert set(secret_scan.train(docs.select("text", F.lit(True).alias("random")).where("false"))) == {0.0}


def plain_repair(rows):
    """Faults, cost, edits and repaired turns of one conversation, from all repairs."""
    rows = sorted(((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    turns = sorted({t for (there, t), _, _ in rows if there})
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    seen, told = set(), []
    for _, role, text in rows:
        rest = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        told.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(told, told[1:]))
    following = {"": "u", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(told) and last in ("", "a") else []
        if i < len(told):
            role, text, fault = told[i]
            cost, edits, out = best(i + 1, last, 0)
            options.append((cost + 3, "D" + edits, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role[:1] == following[last] or (role[:1] == "s" and not last):
                    cost, edits, out = best(i + 1, role[0], 0)
                    options.append((cost + more, "K" + edits, (f"{role}:{text}", *out)))
                cost, edits, out = best(i + 1, following[last], 0)
                options.append((cost + 2 + more, "R" + edits, (f"{'user' if following[last] == 'u' else 'assistant'}:{text}", *out)))
        if inserted < 3:
            cost, edits, out = best(i, following[last], inserted + 1)
            options.append((cost + 2, "I" + edits, (f"{'user' if following[last] == 'u' else 'assistant'}:", *out)))
        return min(options, default=(10 ** 9, "", ()))

    cost, edits, out = best(0, "", 0)
    return (turns[-1] - turns[0] + 1 - len(turns) if turns else 0, *counts.values(), illegal, cost, edits, sha("\n".join(out)))


@pytest.mark.parametrize("section", [128, 5])
def test_repairs_equal_the_best_of_all(spark, monkeypatch, section):
    rng = random.Random(section)
    rows = []
    for conv in range(1500):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 8, 20])):
            usual = "user" if turn % 2 else "assistant"
            role = usual if rng.random() < 0.6 else rng.choice(["user", "assistant", "system", None, "", "tool"])
            text = rng.choice(["Yes.", "no", f"Text {turn}!", f"Text {turn}", "", " \n", None, f"Is it {turn}? "])
            rows.append((conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2]), role, text))
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello there."), (2 ** 60 + 1, 1, "user", "Big id.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"audit": F.lit("clash"), "present": F.lit(1)})
    expected = spark.range(1500).select(F.col("id").alias("conv_id"))
    monkeypatch.setattr(conversations, "SECTION", section)
    if section == 128:
        got = conversations.audit_conversations(table.repartition(7), expected).collect()
        found = {r.conv_id: tuple(r)[1:] for r in got}
    else:
        # Tasks would read the module's own setting, so short sections are tried here.
        found = {}
        for conv in {r[0] for r in rows}:
            one = conversations.Repair(conv)
            own = sorted(((r[1] is not None, r[1] or 0), r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ", r[1]) for r in rows if r[0] == conv)
            parts = [p for k, (_, role, text, turn) in enumerate(own) for p in one.add(turn, role, text, (role, text) in {o[1:3] for o in own[:k]})]
            parts.append(one.end())
            found[conv] = parts[-1][3:]
            assert sha("\n".join(f"{role}:{text}" for part in parts for role, text in part[2])) == parts[-1][-1]
    for conv in {r[0] for r in rows} | (set(range(1500)) if section == 128 else set()):
        assert found[conv] == plain_repair([r[1:] for r in rows if r[0] == conv]), conv


def test_long_conversations(spark):
    rng = random.Random(1)
    rows = [(1, k, "user" if (k + k // 300) % 2 else "assistant", f"Turn {k} ends here.") for k in range(5000) if rng.random() < 0.98]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = conversations.repair_conversations(table).orderBy("part").collect()
    turns = [t for p in parts for t in p.turns]
    assert len(parts) > 30 and parts[-1].cost == 2 * (parts[-1].audit.count("I") + parts[-1].audit.count("R")) + 3 * parts[-1].audit.count("D")
    assert [t.role for t in turns] == ["user", "assistant"] * (len(turns) // 2)
    assert parts[-1].repaired_sha256 == sha("\n".join(f"{t.role}:{t.text}" for t in turns))
    assert conversations.repair_conversations(table.where("false")).count() == 0
