"""Merkle manifest of a dataset: one root for all rows, and a witness that proves each row.

Every row is a leaf, a hash of its columns. The leaves of a source, ordered by id, form a tree
whose nodes hash up to 16 nodes below them. The roots of the sources form one more such tree.
Changing, adding or removing any row changes the root, and a row can be checked against the root
with its witness alone: the hashes of the other nodes in each run on its way up.

The tree grows by appending. Leaves are cut into aligned blocks of 256 that tasks append one by one
to an ``OpenSubtree``. It holds the witnesses of all its leaves in shared form, since neighbours have
most hashes in common; each run that completes extends them by a level. The root of a block is a leaf
to the level above, where it is appended in the same way, until one node remains. What it gathers
there extends the witnesses of all rows below it.

Hashes are SHA-256 in lowercase hexadecimal text, taken over their inputs joined without separator.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.ranking import global_position
from ledgerwise.session import new_location

RUN = 16
BLOCK_LEVELS = 2
BLOCK = RUN**BLOCK_LEVELS
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def join_hash(text: str) -> str:
    """Hash of inputs that are already joined."""
    return hashlib.sha256(text.encode("ascii")).hexdigest()


class OpenSubtree:
    """Subtree that grows leaf by leaf.

    ``levels[k]`` holds the digests of level k in a row. The part of it that belongs to one run,
    less the run's node above a leaf, is that leaf's witness at this level.
    """

    def __init__(self, height: int):
        self.levels: list[list[str]] = [[] for _ in range(height + 1)]

    def append(self, digest: str, level: int = 0) -> None:
        """Add a node; a run that it completes becomes a node of the level above."""
        nodes = self.levels[level]
        nodes.append(digest)
        if len(nodes) % RUN == 0 and level + 1 < len(self.levels):
            self.append(join_hash("".join(nodes[-RUN:])), level + 1)

    def close(self) -> str:
        """Complete the last run of each level, however short, and return the root."""
        for level, nodes in enumerate(self.levels[:-1]):
            if rest := len(nodes) % RUN:
                self.append(join_hash("".join(nodes[-rest:])), level + 1)
        return self.levels[-1][0]


def witness(levels: list[str], place: int) -> list[str]:
    """For leaf number ``place``: digests before and after its node in each run, level by level.

    ``levels`` has the joined digests of each level below the root.
    """
    out = []
    for joined in levels:
        first = place // RUN * RUN
        out.append(joined[first * DIGEST : place * DIGEST])
        out.append(joined[(place + 1) * DIGEST : (first + RUN) * DIGEST])
        place //= RUN
    return out


def fold(leaf: str, steps: list[str]) -> str:
    """Root that follows from a leaf and its witness."""
    return reduce(lambda node, k: join_hash(steps[k] + node + steps[k + 1]), range(0, len(steps), 2), leaf)


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and the value; ``-`` if missing."""
    parts = []
    for value in fields.values():
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _height(count: Column) -> Column:
    """Levels above the leaves of a tree with so many leaves, within one block."""
    return F.least(F.lit(BLOCK_LEVELS), sum(((count > RUN**k).cast("int") for k in range(BLOCK_LEVELS)), F.lit(0)))


def _grow(batches):
    """One row per block: its root and its levels. Nodes arrive as an ordered list."""
    for batch in batches:
        roots, levels = [], []
        for height, nodes in zip(batch.column("height").to_pylist(), batch.column("nodes").to_pylist(), strict=True):
            tree = OpenSubtree(height)
            for node in nodes:
                tree.append(node)
            roots.append(tree.close())
            levels.append(["".join(level) for level in tree.levels[:-1]])
        kept = [name for name in batch.schema.names if name not in ("height", "nodes")]
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in kept] + [pa.array(roots), pa.array(levels, pa.list_(pa.string()))],
            names=[*kept, "root", "levels"],
        )


def _blocks(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """Append ``nodes`` (tree, place, size, digest) to blocks of their tree.

    ``place`` counts from 0 and ``size`` is the tree's number of nodes at this level. ``carried``
    columns become arrays in the order of the nodes. A block never has more than BLOCK nodes.
    """
    node = F.struct("place", "digest", *carried)
    blocks = (
        nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"), "size")
        .agg(F.array_sort(F.collect_list(node)).alias("n"))
        .select(
            "tree",
            "block",
            "size",
            *[F.col(f"n.{c}").alias(c) for c in carried],
            _height(F.col("size")).alias("height"),
            F.col("n.digest").alias("nodes"),
        )
    )
    kept = blocks.drop("height", "nodes")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return blocks.mapInArrow(_grow, f"{schema}, root string, levels array<string>")


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _witnesses(batches):
    """Witness of each node of a block, extended by what the block's root has gathered above."""
    for batch in batches:
        trees, places, steps = [], [], []
        for row in batch.to_pylist():
            count = len(row["levels"][0]) // DIGEST if row["levels"] else 1
            for place in range(count):
                trees.append(row["tree"])
                places.append(row["block"] * BLOCK + place)
                steps.append(witness(row["levels"], place) + row["above"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(trees, batch.column("tree").type), pa.array(places, pa.int64()), pa.array(steps, pa.list_(pa.string()))],
            names=["tree", "block", "above"],
        )


def _extended(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """What each node of ``blocks`` has in its witness, given what their roots gathered ``above``.

    The nodes are blocks of the level below, and named so.
    """
    kind = blocks.schema["tree"].dataType.simpleString()
    found = _join_block(blocks.select("tree", "block", "levels"), above)
    return found.mapInArrow(_witnesses, f"tree {kind}, block long, above array<string>")


def _climb(blocks: DataFrame, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Append block roots, level by level, until each tree has one root.

    Returns tree and root, and tree, block and what the witnesses of the block gain above it.
    """
    levels = [blocks]
    most = blocks.agg(F.max("size")).first()[0] or 0
    while most > BLOCK:
        size = F.expr(f"(size + {BLOCK - 1}) div {BLOCK}")
        nodes = levels[-1].select("tree", F.col("block").alias("place"), size.alias("size"), F.col("root").alias("digest"))
        levels.append(_written(_blocks(nodes, []), folder, f"{name}-{len(levels)}"))
        most = -(-most // BLOCK)
    above = levels[-1].select("tree", "block", F.array().cast("array<string>").alias("above"))
    for upper in reversed(levels[1:]):
        above = _extended(upper, above)
    return levels[-1].select("tree", "root"), above


def _prove(batches):
    """Per row of a block: hash of its witness, and the root that the row as found now leads to."""
    for batch in batches:
        out: dict[str, list] = {
            name: [] for name in ("doc_id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root")
        }
        for block in batch.to_pylist():
            for place, (doc_id, leaf, altered) in enumerate(zip(block["doc_id"], block["leaf"], block["altered"], strict=True)):
                steps = witness(block["levels"], place) + block["above"]
                shared = block["tree"], leaf, block["subroot"], block["root"]
                row = doc_id, *shared, join_hash("".join(steps)), fold(altered or leaf, steps)
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
        kinds = [batch.schema.field("doc_id").type.value_type, batch.schema.field("tree").type] + [pa.string()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True)], names=list(out))


def build_manifest(rows: DataFrame, leaf: Column, altered: Column | None = None) -> DataFrame:
    """Prove each row of ``rows`` (doc_id, source) with hash ``leaf`` against one root for all.

    Returns doc_id, source, leaf, subroot (of the source), root, proof_sha256 (hash of the witness,
    joined from the row up to the root), folded_root and verified. ``folded_root`` is the root that
    follows from the witness and ``altered``, the hash of the row as it is found now, or ``leaf``
    where that is null; it is verified when it equals the root.

    Sources are ordered bytewise, null first. Rows of a source are ordered by id, null first; rows
    with equal ids by their hash, so that repeated rows are leaves of their own in any order. An empty
    table has no root and gives no row. All tables between the steps lie in the shared folder.
    """
    folder = new_location(rows.sparkSession, "manifest")
    changed = F.lit(None).cast("string") if altered is None else altered
    # Hash the texts once; what is sorted and shuffled from here on are hashes.
    leaves = rows.select("doc_id", F.col("source").alias("tree"), leaf.alias("digest"), changed.alias("altered"))
    leaves = _written(leaves, folder, "leaves")
    ranked = global_position(leaves, [F.col(c).asc_nulls_first() for c in ("tree", "doc_id", "digest")])
    sources = ranked.groupBy("tree").agg(F.count(F.lit(1)).alias("size"), F.min("position").alias("first"))
    placed = _join_tree(ranked, _written(sources, folder, "sources"))
    placed = placed.select("*", (F.col("position") - F.col("first")).alias("place"), F.col("digest").alias("leaf"))
    blocks = _written(_blocks(placed, ["doc_id", "leaf", "altered"]), folder, "blocks")
    subroots, above = _climb(blocks, folder, "source")

    numbered = global_position(
        subroots.withColumnRenamed("root", "subroot"), [F.col("tree").asc_nulls_first()], "number", total_out="size"
    ).withColumnRenamed("tree", "source")
    nodes = numbered.select(F.lit(0).alias("tree"), (F.col("number") - 1).alias("place"), "size", F.col("subroot").alias("digest"))
    top = _written(_blocks(nodes, []), folder, "top")
    roots, top_above = _climb(top, folder, "top")
    steps = _extended(top, top_above).join(roots, "tree")
    steps = steps.select((F.col("block") + 1).alias("number"), "root", F.col("above").alias("last"))
    sources = numbered.join(steps, "number").select(F.col("source").alias("tree"), "subroot", "root", "last")

    proofs = _join_tree(_join_block(blocks.drop("root", "size"), above), _written(sources, folder, "subroots"))
    proofs = proofs.withColumn("above", F.concat("above", "last")).drop("last")
    kinds = [rows.schema[c].dataType.simpleString() for c in ("doc_id", "source")]
    schema = "doc_id {}, source {}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return proofs.mapInArrow(_prove, schema.format(*kinds)).withColumn("verified", F.col("folded_root") == F.col("root"))


def _join_tree(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Join on ``tree``, null matching null. One tree may hold most rows, so a bounded table is broadcast."""
    trees = bounded_broadcast(trees.withColumnRenamed("tree", "other_tree"))
    return rows.join(trees, F.col("tree").eqNullSafe(F.col("other_tree"))).drop("other_tree")


def _join_block(blocks: DataFrame, above: DataFrame) -> DataFrame:
    above = above.select(F.col("tree").alias("other_tree"), F.col("block").alias("other_block"), "above")
    same = F.col("tree").eqNullSafe(F.col("other_tree")) & (F.col("block") == F.col("other_block"))
    return blocks.join(above, same).drop("other_tree", "other_block")


def manifest_report(docs: DataFrame) -> DataFrame:
    """Manifest of ``docs`` (doc_id, source, lang, n_chars, text), tried on rows that were tampered with.

    In about one document of five, chosen by its id, the ASCII capitals of the text are made small
    before it is checked. ``verified`` is false for those whose text had any.
    """
    fields = {name: F.col(name) for name in FIELDS}
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = fields | {"text": F.translate("text", capitals, capitals.lower())}
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return build_manifest(docs, leaf_digest(fields), F.when(picked, leaf_digest(tampered)))
