"""Merkle manifest of a dataset: a digest tree over each source and one over the sources.

Rows are sorted by Spark and dealt to blocks of neighbouring leaves, whose size
is a power of the fanout.  Each block hashes its own subtree.  Above the blocks
a butterfly exchange goes on: in every round a block swaps the digest of its
subtree with one partner in each of its siblings' subtrees, and all of them hash
the parent.  After as many rounds as the tree has levels, every block knows the
root and all siblings on its own way there, and nothing has to be sent back down.
The sources' roots are the leaves of a second tree, made the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparktally.llm.common import sorted_groups, stored

FANOUT = 16
BLOCK_LEVELS = 3
RUN = "struct<at:int,digests:array<string>>"  # the neighbours hashed into one parent, and the own place among them
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(texts: Iterator[str] | list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def row_digest(*values: Column | str) -> Column:
    """Digest of a row: each value by its length in bytes and its text, ``-`` for null."""
    fields = [F.col(v) if isinstance(v, str) else v for v in values]
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the position from 0 within each ``tree`` by ``order``, and ``size``, the number of its leaves.

    Spark sorts by range, so a tree with most of the leaves is spread over many tasks.  What they need to know of
    each other is one number for each task and tree.
    """
    by = ["tree", *order]
    ranged = leaves.repartitionByRange(*by).sortWithinPartitions(*by)
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    parts = ranged.groupBy("part", "tree").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.col("tree").alias("own"), "first_row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    placed = ranged.join(parts, (ranged["part"] == parts["part"]) & F.col("tree").eqNullSafe(F.col("own")))
    return placed.withColumn("place", F.col("before") + F.col("row") - F.col("first_row")).select(*leaves.columns, "place", "size")


def levels_of(leaves: list[str], fanout: int, levels: int, size: int) -> list[list[str]]:
    """Digests of a block's subtree, level by level from the leaves to its one top node; ``size`` counts the tree's leaves."""
    found = [leaves]
    # A tree of one block ends where one node is left; else every block has a node on the same level.
    while len(found) <= levels if size > fanout ** levels else len(found[-1]) > 1:
        last = found[-1]
        found.append([digest_of(last[i:i + fanout]) for i in range(0, len(last), fanout)])
    return found


def block_roots(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per block of (tree, place, size, digest): tree, block, blocks (of the tree) and the digest of its top node."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "tree_key", "block"):
            top = levels_of(group["digest"].to_pylist(), fanout, levels, group["size"][0].as_py())[-1]
            first = group.slice(0, 1).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([first["tree"], first["block"], first["size"], pa.array(top)], names=["tree", "block", "size", "digest"])

    keyed = leaves.select("tree", tree_key(), block_of(fanout, levels), "place", "size", "digest")
    spread = keyed.repartition("tree_key", "block").sortWithinPartitions("tree_key", "block", "place")
    found = spread.mapInArrow(hashed, "tree string, block long, size long, digest string")
    return found.select("tree", tree_key(), "block", F.ceil(F.col("size") / fanout ** levels).cast("long").alias("blocks"), "digest")


def block_of(fanout: int, levels: int) -> Column:
    return F.floor(F.col("place") / fanout ** levels).cast("long").alias("block")


def tree_key() -> Column:
    """The tree's name as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree_key")


def exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """Let the blocks swap digests round by round until each has its tree's root (``digest``) and the ``runs`` on the way there."""
    state = stored(blocks.withColumn("runs", F.array().cast(f"array<{RUN}>")), "manifest-blocks")
    most = state.agg(F.max("blocks")).first()[0] or 0
    width = 1  # blocks below each node of this round
    while width < most:
        node = F.floor(F.col("block") / width).cast("long")
        first = (node - F.pmod(node, F.lit(fanout))).cast("long")
        last = F.least(first + fanout - 1, F.floor((F.col("blocks") - 1) / width).cast("long"))
        asked = state.filter(F.col("blocks") > width).select("*", node.alias("node"), F.explode(F.sequence(first, last)).alias("sibling"))
        # The partner stands at the same place below the sibling; a last, smaller subtree shares its blocks out in turn.
        below = F.least(F.lit(width), F.col("blocks") - F.col("sibling") * width)
        partner = F.col("sibling") * width + F.pmod(F.pmod(F.col("block"), F.lit(width)), below)
        asked = asked.select("tree_key", "block", "node", "sibling", partner.alias("partner"))
        answers = state.select("tree_key", F.col("block").alias("partner"), F.col("digest").alias("answer"))
        heard = asked.join(answers, ["tree_key", "partner"]).groupBy("tree_key", "block").agg(
            F.sort_array(F.collect_list(F.struct("sibling", "answer"))).alias("run"), F.first("node").alias("node"))
        run = F.struct((F.col("node") - F.col("run.sibling")[0]).cast("int").alias("at"), F.col("run.answer").alias("digests"))
        heard = heard.select("tree_key", "block", F.sha2(F.array_join("run.answer", ""), 256).alias("parent"), run.alias("new"))
        joined = state.join(heard, ["tree_key", "block"], "left")
        runs = F.when(F.col("new").isNotNull(), F.concat("runs", F.array("new"))).otherwise(F.col("runs"))
        state = stored(joined.select("tree", "tree_key", "block", "blocks", F.coalesce("parent", "digest").alias("digest"), runs.alias("runs")), "manifest-blocks")
        width *= fanout
    return state


def ways_up(leaves: DataFrame, blocks: DataFrame, fanout: int, levels: int, schema: str, judge: Callable[[dict, list, dict], tuple]) -> DataFrame:
    """What ``judge`` gives for every leaf, the runs on its way up to the root of its tree, and its block.

    The leaves go to their blocks once more, each led by the block's own row.
    """
    row = F.struct(*(c for c in leaves.columns if c not in ("tree", "place")))
    members = leaves.select(tree_key(), block_of(fanout, levels), "place", row.alias("leaf"))
    top = F.struct(*(c for c in blocks.columns if c not in ("tree_key", "block")))
    heads = blocks.select("tree_key", "block", F.lit(-1).cast("long").alias("place"), top.alias("top"))
    both = members.unionByName(heads, allowMissingColumns=True)

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "tree_key", "block"):
            block, rows = group["top"][0].as_py(), group["leaf"].slice(1).to_pylist()
            upper = [(r["at"], r["digests"]) for r in block["runs"]]
            nodes = levels_of([r["digest"] for r in rows], fanout, levels, rows[0]["size"])[:-1]
            found = []
            for i, leaf in enumerate(rows):
                runs = []
                for level in nodes:
                    runs.append((i % fanout, level[i - i % fanout:i - i % fanout + fanout]))
                    i //= fanout
                found.append(judge(leaf, runs + upper, block))
            yield from pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names).to_batches()

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names, types = arrow.names, arrow.types
    return both.repartition("tree_key", "block").sortWithinPartitions("tree_key", "block", "place").mapInArrow(climb, schema)


def folded(leaf: str, runs: list[tuple[int, list[str]]]) -> str:
    """The root that follows from a leaf and the runs on its way up; the leaf's own former digests are not used."""
    for at, digests in runs:
        leaf = digest_of([*digests[:at], leaf, *digests[at + 1:]])
    return leaf


def manifest(docs: DataFrame, received: Column | None = None, proofs: bool = False, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaf`` is the digest of the row's doc_id, source, lang, n_chars and text.  The leaves of a source, by ascending
    doc_id, form a tree: every ``fanout`` neighbours are hashed into a parent until ``subroot`` is left.  The subroots, by
    source, form the tree under ``root``.  ``proof_sha256`` is the digest of all siblings on the way from leaf to root.
    ``received`` is an expression for the digest (:func:`row_digest`) of the row as it was found again, by default the
    row's own.  ``folded_root`` follows from it and the siblings, and ``verified`` tells whether it is the root.
    With ``proofs`` a column ``proof`` lists the runs of siblings, each with the row's own place in it.

    Nulls count as values of their own: a null source is a source and comes first, as does a null doc_id in its source.
    Rows with the same doc_id follow each other by digest.  An empty table gives no rows.  Other columns are ignored.
    """
    leaf = row_digest(*COLUMNS)
    leaves = docs.select(F.col("source").cast("string").alias("tree"), "doc_id", leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    leaves = numbered(leaves, ["doc_id", "digest"])
    blocks = exchanged(block_roots(leaves, fanout, block_levels), fanout)

    sources = blocks.filter("block = 0").select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = numbered(sources, ["source"])
    tops = exchanged(block_roots(sources, fanout, block_levels), fanout)
    ways = ways_up(sources, tops, fanout, block_levels, f"source string, root string, source_runs array<{RUN}>",
                   lambda leaf, runs, block: (leaf["source"], block["digest"], [{"at": at, "digests": d} for at, d in runs]))
    ways = ways.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree_key"), "root", "source_runs")
    blocks = blocks.join(ways, "tree_key").select("tree_key", "block", "tree", F.col("digest").alias("subroot"), "root", F.concat("runs", "source_runs").alias("runs"))

    def judged(leaf: dict, runs: list, block: dict) -> tuple:
        siblings = digest_of([d for at, digests in runs for i, d in enumerate(digests) if i != at])
        root = folded(leaf["received"], runs)
        found = (leaf["doc_id"], block["tree"], leaf["digest"], block["subroot"], block["root"], siblings, root, root == block["root"])
        return (*found, [{"at": at, "digests": d} for at, d in runs]) if proofs else found

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, leaf string, subroot string, root string, "
              "proof_sha256 string, folded_root string, verified boolean" + (f", proof array<{RUN}>" if proofs else ""))
    return ways_up(leaves, blocks, fanout, block_levels, schema, judged)
