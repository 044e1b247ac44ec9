"""Group near-duplicate documents with a MinHash LSH forest.

A document is its set of five-word shingles; documents with equal sets are one node. The
forest sorts the nodes by 32 different orders of their MinHash values. Nodes that agree in
the first four values of an order form a region, where links are sought in two ways: with
the neighbours of longest common prefix, which looks deeper the denser the region is, and
with the region's most central node. Each node's best candidate is compared first, on
full shingle sets; after that only candidates that would join two groups are compared.
Where a region still holds several groups, every two of its nodes from different groups are
compared, so no link within a region that would join two groups is missed.

With a similarity of 0.75, two nodes share no region once in 200,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtline.llm.columns import unused_name
from courtline.llm.components import connected_components
from courtline.llm.text_blocks import SPACES, TextBlock, mix, text_blocks, windows
from courtline.sources.tables import store

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
HASH_BITS = 47
"""What `TextBlock.keys` keeps of a hash in the largest block; using no more makes hashes equal in all blocks."""
TREES, DEPTH = 32, 4
REGION = ["tree", "prefix"]
NEIGHBOURS = 3
REGION_ROWS = 4096
"""Longer regions are sorted in slices of about this size; their central node joins the slices."""
CELL_SHINGLES = 1 << 19
"""About how many shingles of a region are compared with as many others in one piece of work."""

_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, ordered by text.

    A text with fewer than five words has one shingle of all its words; one without words has none.
    """
    block = block.lower()
    starts, ends, text = block.words(SPACES)
    words = block.span_hashes(starts, ends)
    runs, whole = windows(words, text, SHINGLE_WORDS)
    texts, hashes = [text[:len(runs)][whole]], [runs[whole]]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(np.append(first, len(text)))
    for size in range(1, SHINGLE_WORDS):
        own = first[sizes == size]
        h = np.full(len(own), size, np.uint64)
        for k in range(size):
            h = mix(h) + words[own + k]
        texts.append(text[own])
        hashes.append(mix(h))
    keys = np.unique(block.keys(np.concatenate(texts), np.concatenate(hashes)))
    bits = np.uint64(block.n_rows.bit_length())
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), mix((keys << bits) >> np.uint64(64 - HASH_BITS))


def _identity(docs: DataFrame) -> list[Column]:
    return [docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"), docs["text"].cast("string").alias("text")]


def sketch(docs: DataFrame) -> DataFrame:
    """Per row: the size and a 128-bit digest of its shingle set, and its place in every tree."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                text, shingles = shingle_sets(block)
                n = np.bincount(text, minlength=block.n_rows)
                have = np.flatnonzero(n)
                edges = np.concatenate([[0], np.cumsum(n[have])[:-1]]).astype(np.int64)
                least = np.zeros((block.n_rows, TREES * DEPTH), np.uint32)
                digest = np.zeros((block.n_rows, 2), np.uint64)
                if len(have):
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for k, factor in enumerate(_FACTORS):
                        least[have, k] = np.minimum.reduceat(short * factor, edges)
                    digest[have, 0] = np.add.reduceat(shingles, edges)
                    digest[have, 1] = np.add.reduceat(mix(shingles), edges)
                own, after = least.reshape(-1, TREES, DEPTH), np.roll(least, -DEPTH, 1).reshape(-1, TREES, DEPTH)
                prefix = np.zeros(own.shape[:2], np.uint64)
                for k in range(DEPTH):
                    prefix = mix(prefix + own[:, :, k])
                rest = (after[:, :, 0].astype(np.uint64) << np.uint64(32)) | after[:, :, 1]
                rows = batch.slice(block.first_row, block.n_rows)

                def lists(a: np.ndarray) -> pa.Array:
                    return pa.ListArray.from_arrays(np.arange(len(a) + 1, dtype=np.int32) * TREES, pa.array(a.ravel().view(np.int64)))

                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_hash"], pa.array(n, pa.int64()), *(pa.array(d.view(np.int64)) for d in digest.T.copy()),
                     lists(prefix), lists(rest)],
                    ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "prefixes", "rests"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*_identity(docs)).mapInArrow(
        measure, f"doc_id {kind}, text_hash long, n_shingles long, set_a long, set_b long, prefixes array<long>, rests array<long>")


def region_members(nodes: DataFrame) -> DataFrame:
    """node, tree, prefix and rest for every region of two or more nodes, with the region's size n."""
    forest = nodes.select("node", F.posexplode(F.arrays_zip("prefixes", "rests")).alias("tree", "t")).select(
        "node", "tree", F.col("t.prefixes").alias("prefix"), F.col("t.rests").alias("rest"))
    sizes = forest.groupBy(*REGION).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return forest.join(sizes, REGION)


def candidates(members: DataFrame) -> DataFrame:
    """Pairs of nodes worth comparing first: a < b, and in how many places of the forest they met."""
    central = members.groupBy("node").agg(F.sum("n").alias("weight"))
    leaders = members.join(central, "node").groupBy(*REGION).agg(
        F.max(F.struct("weight", -F.col("node"))).alias("first")).select(*REGION, (-F.col("first.col2")).alias("other"))
    to_leader = members.join(leaders, REGION).select("node", "other")
    slices = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / REGION_ROWS))
    order = Window.partitionBy(*REGION, slices).orderBy("rest", "node")
    before = F.array(*(F.lag("node", k).over(order) for k in range(1, NEIGHBOURS + 1)))
    near = members.select("node", before.alias("before")).select("node", F.explode("before").alias("other"))
    pairs = to_leader.union(near).where("node <> other")
    return pairs.groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).agg(F.count(F.lit(1)).alias("met"))


def node_shingles(chosen: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """node and its full shingle set, for the chosen nodes."""
    wanted = chosen.distinct().join(nodes, "node").select(
        "node", F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text"))
    known = docs.select(*_identity(docs))
    texts = known.join(wanted, known["doc_id"].eqNullSafe(wanted["_doc"]) & (known["text_hash"] == wanted["_text"])).select("node", "text")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                text, hashes = shingle_sets(block)
                edges = np.searchsorted(text, np.arange(block.n_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].slice(block.first_row, block.n_rows), pa.ListArray.from_arrays(edges, pa.array(hashes.view(np.int64)))],
                    ["node", "shingles"])

    return store(docs.sparkSession, texts.dropDuplicates(["node"]).mapInArrow(shingles, "node long, shingles array<long>"), "shingles")


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = node_shingles(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs)
    a, b = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", common.alias("i"), (F.size("set_a") + F.size("set_b")).alias("n"))
    return both.where(100 * F.col("i") >= SIMILAR_PERCENT * (F.col("n") - F.col("i"))).select("a", "b")


def common_shingles(shingles: np.ndarray, sizes: np.ndarray, seekers: np.ndarray) -> np.ndarray:
    """How many shingles each seeker has in common with each set; `shingles` has all sets in a row."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code, times = np.unique(shingles, return_inverse=True, return_counts=True)
    often = 32 * times > len(sizes)
    column = np.cumsum(often) - 1
    dense = np.zeros((len(sizes), int(often.sum())), np.float32)
    mine = often[code]
    dense[owner[mine], column[code[mine]]] = 1
    common = (dense[seekers] @ dense.T).astype(np.int64)
    rare = ~mine & (times[code] > 1)
    owner, code = owner[rare], code[rare]
    edges, marked = np.searchsorted(owner, np.arange(len(sizes) + 1)), np.zeros(len(times), bool)
    for row, seeker in enumerate(seekers):
        own = code[edges[seeker]:edges[seeker + 1]]
        if len(own):
            marked[own] = True
            common[row] += np.bincount(owner[marked[code]], minlength=len(sizes))
            marked[own] = False
    return common


def links_between_groups(members: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of groups (a, b) that a link joins, from all pairs of nodes that share a region.

    `groups` has the root of every node. In a region all nodes outside its largest group seek
    links with all others. Large regions are cut into cells in which a part of the seekers
    meets a part of the nodes, so that every such pair meets in one cell. Regions so small
    that their nodes were all candidates of each other are left out.
    """
    known = members.where(F.col("n") > NEIGHBOURS + 1).select(*REGION, "node").join(groups, "node")
    sizes = known.groupBy(*REGION, "root").agg(F.sum("n_shingles").alias("size"))
    mixed = sizes.groupBy(*REGION).agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("size").alias("size"), F.max(F.struct("size", "root")).alias("largest")).where("n_groups > 1")

    def parts(size: Column) -> Column:
        return F.ceil(size / CELL_SHINGLES).cast("int")

    placed = known.join(mixed.select(*REGION, "largest", parts(F.col("size")).alias("n_parts"),
                                     parts(F.col("size") - F.col("largest.size")).alias("n_seeking")), REGION).select(
        *REGION, "node", "root", "n_parts", "n_seeking", F.pmod(F.xxhash64("node"), "n_parts").cast("int").alias("part"),
        F.when(F.col("root") != F.col("largest.root"), F.pmod(F.xxhash64("node", F.lit(1)), "n_seeking")).otherwise(-1).cast("int").alias("seeking"))
    met = F.transform(F.sequence(F.lit(0), F.col("n_seeking") - 1), lambda k: F.struct(F.col("part").alias("part"), k.alias("seeking")))
    sought = F.transform(F.sequence(F.lit(0), F.col("n_parts") - 1), lambda k: F.struct(k.alias("part"), F.col("seeking").alias("seeking")))
    cells = F.when(F.col("seeking") < 0, met).otherwise(F.array_union(met, sought))
    placed = store(docs.sparkSession, placed.select(*REGION, "node", "root", "part", "seeking", F.explode(cells).alias("cell")).select(
        *REGION, "cell", "node", "root", (F.col("part") == F.col("cell.part")).alias("met"), (F.col("seeking") == F.col("cell.seeking")).alias("seeks")), "cells")
    sets = node_shingles(placed.select("node"), nodes, docs)
    together = placed.join(sets, "node").groupBy(*REGION, "cell").agg(
        F.collect_list(F.struct("root", "met", "seeks", "shingles")).alias("rows")).select("rows")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for k in range(batch.num_rows):
                root, met, seeks, sets = batch["rows"].slice(k, 1).flatten().flatten()
                root, met = np.asarray(root), met.to_numpy(zero_copy_only=False)
                seekers = np.flatnonzero(seeks.to_numpy(zero_copy_only=False))
                n = np.diff(np.asarray(sets.offsets))
                common = common_shingles(np.asarray(sets.flatten()), n, seekers)
                similar = 100 * common >= SIMILAR_PERCENT * (n[seekers, None] + n - common)
                a, b = np.nonzero(similar & met & (root[seekers, None] != root))
                a, b = root[seekers[a]], root[b]
                found.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0))
            a, b = np.unique(np.concatenate(found), axis=0).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return together.mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row with its group: doc_id, text_hash, n_shingles, component_id, kept.

    Two documents are linked if 100 times their common shingles are at least 75 times all their
    shingles; `component_id` is the smallest doc_id that links reach. NULL and empty texts and
    texts without words have no shingles and are groups of their own. Rows that repeat a
    doc_id are compared by their texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = store(spark, sketch(docs), "sketches")
    digest = ["set_a", "set_b"]
    first = F.min_by(F.struct("doc_id", "text_hash", "n_shingles", "prefixes", "rests"), F.struct("doc_id", "text_hash")).alias("f")
    nodes = store(spark, rows.where("n_shingles > 0").groupBy(*digest).agg(first, F.min("doc_id").alias("first_doc")).select(
        F.monotonically_increasing_id().alias("node"), *digest, "first_doc", "f.*"), "nodes")
    members = store(spark, region_members(nodes), "forest")
    pairs = store(spark, candidates(members), "candidates")
    ends = pairs.select("a", "b", "met", F.explode(F.array("a", "b")).alias("node"))
    best = ends.groupBy("node").agg(F.max(F.struct("met", "a", "b")).alias("p")).select("p.a", "p.b").distinct()
    links = store(spark, confirmed(best, nodes, docs), "links")
    groups = store(spark, connected_components(links), "groups")

    def root(of: str) -> DataFrame:
        return groups.select(F.col("node").alias(of), F.col("root").alias(f"root_{of}"))

    apart = (pairs.join(best, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
             .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))
    links = links.union(confirmed(apart, nodes, docs))
    groups = store(spark, nodes.select("node", "n_shingles").join(connected_components(links), "node", "left").select(
        "node", "n_shingles", F.coalesce("root", "node").alias("root")), "groups")
    joined = connected_components(links_between_groups(members, groups, nodes, docs)).toDF("root", "joined")
    known = nodes.join(groups.join(joined, "root", "left").select("node", F.coalesce("joined", "root").alias("root")), "node").select(
        *digest, "first_doc", "root")
    smallest = known.groupBy("root").agg(F.min("first_doc").alias("component"))
    named = known.join(smallest, "root").select(*digest, "component")
    return rows.join(named, digest, "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document, its shingle count, its group and whether it is the one that stays."""
    return group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with its own columns; rows that repeat doc_id and text become one."""
    kept = group_near_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text")).distinct()
    name = unused_name(docs, "_hash")
    hashed = docs.withColumn(name, F.xxhash64("text"))
    return hashed.join(kept, hashed["doc_id"].eqNullSafe(kept["_doc"]) & (hashed[name] == kept["_text"]), "left_semi").dropDuplicates(
        ["doc_id", name]).drop(name)
