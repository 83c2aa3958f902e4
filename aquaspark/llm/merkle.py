"""A manifest of a dataset as Merkle trees: one tree for each source, and one over the sources' roots.

A document's leaf is a hash of its fields. Sixteen neighbouring nodes are hashed together, level by level. Two levels
at a time are done in blocks of 256 nodes: a block holds each level as one string of hexadecimal digests of fixed width,
so a run of siblings is a substring, and what stands before and after a node in its run proves the node. The
blocks' top nodes form the next, 256 times smaller table. All of it is column expressions. No task holds more than one
block of a source at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaspark.llm.tables import written
from aquaspark.operators.common import with_global_position

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes hashed together, characters of a digest, and nodes in a block of two levels.
RUN, DIGEST, BLOCK = 16, 64, 256


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes, a colon and its value, or as ``-`` if null."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with these siblings. It is the dataset's root if the leaf belongs there."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _parents(level: Column) -> Column:
    width = RUN * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """What stands before and after node ``at`` in its run."""
    width, own = RUN * DIGEST, (at % RUN) * DIGEST
    run = F.substring(level, F.floor(at / RUN).cast("int") * width + 1, F.lit(width))
    return F.struct(F.substring(run, F.lit(1), own).alias("before"), F.substring(run, own + DIGEST + 1, F.lit(width)).alias("after"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of 256 neighbouring nodes (``tree``, ``at``, ``n`` nodes in the tree, ``digest``, ``item``) with their levels and top node."""
    node = F.struct("at", "digest", "item")
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.max("n").alias("n"), F.array_sort(F.collect_list(node)).alias("nodes"))
    lowest = F.array_join(F.col("nodes.digest"), "")
    levels = blocks.withColumn("lower", lowest).withColumn("upper", _parents(F.col("lower")))
    # A tree of one node has no more levels, one of up to 16 has one. The last block of a larger tree rises as far as the others.
    top = F.when(F.col("n") == 1, F.col("lower")).when(F.col("n") <= RUN, F.col("upper")).otherwise(_parents(F.col("upper")))
    return levels.withColumn("top", top)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The written blocks of every second level, up to one block for each tree."""
    largest, rounds = nodes.agg(F.max("n")).first()[0] or 0, []
    while True:
        rounds.append(written(_blocks(nodes), "merkle"))
        if largest <= BLOCK:
            return rounds
        largest = -(-largest // BLOCK)
        nodes = rounds[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"), F.lit(None).cast("int").alias("item"))


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each lowest node with its siblings on the way up. ``tops`` has each tree's top node and the path above it."""
    opened = tops.select("tree", F.lit(0).cast("long").alias("at"), "subroot", "path")
    for blocks in reversed(rounds):
        above = opened.select(F.col("tree").alias("__tree"), F.col("at").alias("__at"), "subroot", F.col("path").alias("__above"))
        steps = F.when(F.col("n") == 1, 0).when(F.col("n") <= RUN, 1).otherwise(2)

        def node(x: Column, i: Column) -> Column:
            own = F.array(_siblings(F.col("lower"), i), _siblings(F.col("upper"), F.floor(i / RUN).cast("int")))
            return F.struct(x["at"].alias("at"), x["digest"].alias("digest"), x["item"].alias("item"), F.concat(F.slice(own, F.lit(1), steps), F.col("__above")).alias("path"))

        joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("block") == F.col("__at")))
        opened = joined.select("tree", "subroot", F.inline(F.transform("nodes", node)))
    return opened


def build_manifest(documents: DataFrame, copy_text: str | None = None) -> DataFrame:
    """Each document's leaf, its source's root, the dataset's root, and the siblings that prove the leaf.

    A source's leaves are in order of ``doc_id``, null first, and then of the digest, so rows that share an id have a fixed order too.
    A null source is a source, and comes first. Every row is a leaf, equal rows as well. An empty table gives an empty
    manifest. Columns other than the five fields are ignored. ``copy_text`` names a column with
    the text as some copy of the dataset holds it; ``copy_leaf`` is then that copy's leaf.
    """
    copied = leaf_digest(*[F.col(copy_text if f == "text" and copy_text else f) for f in FIELDS])
    fields = documents.select(F.col("source").alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("digest"), F.struct("doc_id", copied.alias("copy_leaf")).alias("item"))
    # Written first, since ordering reads the rows twice and the texts should be hashed once.
    leaves = written(fields, "merkle")
    order = [F.col("tree").asc_nulls_first(), F.col("item.doc_id").asc_nulls_first(), F.col("digest")]
    ordered = with_global_position(leaves, order, "place")
    trees = ordered.groupBy(F.col("tree").alias("__tree")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    placed = ordered.join(trees, F.col("tree").eqNullSafe(F.col("__tree"))).withColumn("at", F.col("place") - F.col("first"))
    sources = _climb(placed.select("tree", "at", "n", "digest", "item"))

    subroots = sources[-1].select(F.struct(F.col("tree").alias("source")).alias("item"), F.col("top").alias("digest"))
    ranked = with_global_position(subroots, [F.col("item.source").asc_nulls_first()], "place")
    over = _climb(ranked.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("at"), F.lit(ranked.count()).alias("n"), "digest", "item"))
    root = over[-1].select("top").first()
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    whole = over[-1].select("tree", F.col("top").alias("subroot"), no_steps.alias("path"))
    tops = _descend(over, whole).select(F.col("item.source").alias("tree"), F.col("digest").alias("subroot"), "path")
    proofs = _descend(sources, tops)
    return proofs.select("item.doc_id", F.col("tree").alias("source"), F.col("digest").alias("leaf"), "subroot",
                         F.lit(root and root[0]).cast("string").alias("root"), "path", "item.copy_leaf")


def verify_copy(documents: DataFrame, copy_text: str) -> DataFrame:
    """For each document whether a copy's text, given in column ``copy_text``, still leads to the dataset's root.

    ``proof_sha256`` is one digest of the siblings that the check took. See ``build_manifest`` for odd rows.
    """
    folded = build_manifest(documents, copy_text).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded_root(F.col("copy_leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
