"""Secrets in texts: assigned passwords and keys, known key formats, and strings that look random.

Three patterns find secrets by their form. What they miss is found by two models of which character follows which,
one learnt from random strings and one from ordinary identifiers: a long token is taken for a secret if the first model
explains it far better. All of it is column expressions.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Assigned values, cloud access keys and hexadecimal strings. A shorter match of the last two is never part of a longer one, so their
#: least lengths stand in the patterns. An assignment's cannot: one that is too short still uses up its text.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (("assign", ASSIGN), ("access", "AKIA[A-Z0-9]{16,}"), ("hex", "[0-9a-f]{24,}"))
LEAST_VALUE = 6
#: Tokens that the models judge.
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Runs of one character, as lines and fillers have, and alphabets.
RULERS = "".join(c * 4 for c in ALPHABET)
#: How many nats the random model has to be ahead by: odds of 160,000 to one.
AHEAD = 12.0
#: Documents that samples are drawn from, about.
SAMPLED_DOCUMENTS = 2000

SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"


def labelled_samples(documents: DataFrame, about: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """Strings (``text``) with a label (``random``), made from about ``about`` documents chosen by a hash of their id.

    Random ones are digests of the texts, written in the usual alphabets of keys. Ordinary ones are the texts' words and
    numbers, joined as names in code and paths are, and runs of one character.
    """
    share = min(1.0, about / max(1, documents.count()))
    chosen = documents.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)) & F.col("text").isNotNull())
    digest = F.sha2(F.col("text"), 384)
    coded = F.base64(F.unhex(digest))
    keys = F.array(digest, coded, F.translate(coded, "+/=", "-_"), F.upper(F.translate(coded, "+/=", "")))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z0-9]+"), F.lit(0))
    styles = ((lambda w: w, "_"), (lambda w: F.initcap(w), ""), (lambda w: F.upper(w), "_"), (lambda w: F.lower(w), "-"), (lambda w: F.lower(w), "/"))
    fifth = F.ceil(F.size(words) / len(styles)).cast("int")
    names = F.array(*[F.array_join(F.transform(F.slice(words, k * fifth + 1, fifth), change), joint) for k, (change, joint) in enumerate(styles)], F.lit(RULERS))
    return chosen.select(F.explode(keys).alias("text"), F.lit(True).alias("random")).union(chosen.select(F.explode(names), F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """For each pair of characters the log-likelihood ratio of the second after the first, random over ordinary.

    Pairs are counted with one added to each. At most twice the square of the alphabet's size is gathered. Null texts and
    other characters teach nothing.
    """
    # The match is empty and moves on by one character, so pairs overlap.
    pairs = F.regexp_extract_all("text", F.lit("(?=([A-Za-z0-9+/_=-]{2}))"), F.lit(1))
    known = samples.select("random", F.explode(pairs).alias("pair"))
    counts = Counter({(r.random, r.pair): r["count"] for r in known.groupBy("random", "pair").count().collect()})
    follow = {(kind, a): len(ALPHABET) + sum(counts[kind, a + b] for b in ALPHABET) for kind in (True, False) for a in ALPHABET}
    chance = lambda kind, a, b: math.log((counts[kind, a + b] + 1) / follow[kind, a])
    return [round(chance(True, a, b) - chance(False, a, b), 4) for a in ALPHABET for b in ALPHABET]


def likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """How much better the random model explains ``token``, in nats."""
    # As text, the whole table is one literal of the plan, parsed once.
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    step = lambda last, place: F.struct((last["sum"] + F.when(last["at"] < 0, 0.0).otherwise(F.get(table, last["at"] * len(ALPHABET) + place))).alias("sum"), place.alias("at"))
    return F.aggregate(places, F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("at")), step)["sum"]


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches from left to right. A text between two matches starts where the last one ended."""
    both = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda between, match: F.struct(F.length(between).alias("skip"), match.alias("match")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["skip"]
        end = start + F.length(step["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), step["match"].alias("value")).cast(SPAN)
        return F.when(step["match"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    # Most texts have no match and are searched once only.
    return F.when(text.rlike(pattern), F.aggregate(both, first, add)["spans"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(documents: DataFrame, ratios: list[float], ahead: float = AHEAD) -> DataFrame:
    """Each document's secrets (``secrets``): start, end, kind and value, by start and then by kind.

    Places count characters from 0, the end is exclusive. Kinds are assign, access, hex and random; the last is for
    tokens of 20 characters or more that only the models find, so they overlap no other secret. A null text has no secrets. Rows
    stay as they are, repeated ones too, and other columns are ignored.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = [*PATTERNS, ("random", TOKEN)]
    spans = docs.select("doc_id", *[_spans(F.col("text"), pattern, kind, rank).alias(kind) for rank, (kind, pattern) in enumerate(kinds)])
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= LEAST_VALUE)
    formed = spans.select("doc_id", reduce(F.concat, [assigned, F.col("access"), F.col("hex")]).alias("formed"), "random")
    missed = F.filter("random", lambda s: ~F.exists("formed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    random = F.filter(missed, lambda s: likelihood_ratio(s["value"], ratios) > ahead)
    return formed.select("doc_id", F.array_sort(F.concat("formed", random)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, with commas between."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Each document's number of secrets of each form, a digest of where these are, and where all its secrets are."""
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    formed = F.filter("secrets", lambda s: s["kind"] != "random")
    return find_secrets(documents, ratios).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind, _ in PATTERNS],
        F.sha2(span_list(formed), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
