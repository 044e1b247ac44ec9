"""Group documents whose SimHash fingerprints differ in a few bits, found by pigeonring filtering.

A fingerprint is a ring of five segments. If two fingerprints differ in at most four bits,
some segment starts a chain around the ring whose first k segments together differ in at most
4k/5 bits, for every k. So that segment is equal in both, and the next one differs in one bit
at most, which leaves one of its halves equal. Fingerprints that agree in a segment and in half
of the next one form a region. In a region a pair must keep the budget of every longer chain
before all its bits are compared.

Documents with one fingerprint are one node, and a region's links leave its task as a tree, so
neither copies nor dense regions are expanded into pairs. Regions of more than `SLICE` nodes
are searched in slices first; after that only nodes that are still in different groups are
compared across slices, so no link is lost and no task holds a whole region.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from courtline.llm.components import connected_components
from courtline.sources.tables import store

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
SEGMENTS = [13, 13, 13, 13, 12]
SLICE = 4096
_HASHES = 1 << 18
"""About how many shingle hashes are counted at once."""


def _segment_masks() -> list[int]:
    edges = np.cumsum([0, *SEGMENTS])
    return [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]


def _chains() -> tuple[list[int], np.ndarray]:
    """Per region kind, the bits that must be equal, and the masks of its chains of 2 to 5 segments."""
    masks, equal, chains = _segment_masks(), [], []
    for start in range(len(masks)):
        ring = masks[start:] + masks[:start]
        upper = ring[1] & (ring[1] << (SEGMENTS[(start + 1) % len(masks)] // 2))
        for half in (upper, ring[1] ^ upper):
            equal.append(ring[0] | half)
            chains.append([sum(ring[:k]) for k in range(2, len(masks) + 1)])
    return equal, np.array(chains, np.uint64)


EQUAL_BITS, CHAINS = _chains()
BUDGETS = [k * MAX_BITS // len(SEGMENTS) for k in range(2, len(SEGMENTS) + 1)]


def shingle_hashes(text: bytes) -> np.ndarray:
    """XXH64 of every run of four words of a text, or of all its words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    runs = map(b" ".join, zip(*(islice(words, k, None) for k in range(SHINGLE_WORDS))))
    return np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(words) - SHINGLE_WORDS + 1)


def majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half of its hashes; `sizes` has the number of hashes of each text."""
    out, have = np.zeros(len(sizes), np.uint64), np.flatnonzero(sizes)
    if not len(have):
        return out
    sizes = sizes[have]
    # Eight counters share a 64-bit word, so one sum covers at most 255 hashes.
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + 255 * within
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        bits = (2 * counts > sizes[:, None]).astype(np.uint64)
        out[have] |= (bits << np.arange(k, 64, 8, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return out


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the 64-bit fingerprint of every row, as a signed long."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hashes, sizes = [], [], []
            for text in batch["text"].cast(pa.large_binary()):
                hashes.append(shingle_hashes(text.as_py() or b""))
                sizes.append(len(hashes[-1]))
                if sum(sizes) >= _HASHES:
                    found.append(majority(np.concatenate(hashes), np.array(sizes)))
                    hashes, sizes = [], []
            if sizes:
                found.append(majority(np.concatenate(hashes), np.array(sizes)))
            values = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(measure, f"doc_id {kind}, fingerprint long")


def close(a: np.ndarray, b: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Which places of a and b, found in regions of these kinds, hold fingerprints that link."""
    differ = a ^ b
    places = np.arange(differ.size)
    flat, kind = differ.ravel(), np.broadcast_to(kind, differ.shape).ravel()
    for chain, budget in enumerate(BUDGETS):
        places = places[np.bitwise_count(flat[places] & CHAINS[kind[places], chain]) <= budget]
    return places


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a group's label is its first place."""
    while True:
        one, other = label[a], label[b]
        if (one == other).all():
            return label
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        label = parent[label]


def region_trees(prints: np.ndarray, ends: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The first place of every fingerprint's group; regions stand in a row, `ends` says where each one's does."""
    label = np.arange(len(prints))
    left, step = label, 0
    while len(left):
        step += 1
        left = left[left + step < ends[left]]
        apart = left[label[left] != label[left + step]]
        linked = apart[close(prints[apart], prints[apart + step], kind[apart])]
        label = _merge(label, linked, linked + step)
    return label


def _links_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.asarray(batch["prints"].flatten()).view(np.uint64)
        sizes = np.diff(np.asarray(batch["prints"].offsets))
        label = region_trees(prints, np.repeat(np.cumsum(sizes), sizes), np.repeat(np.asarray(batch["kind"]), sizes))
        own = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[own].view(np.int64)), pa.array(prints[label[own]].view(np.int64))], ["a", "b"])


def _links_between_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((0, 2), np.int64)]
        for k in range(batch.num_rows):
            root, prints, met, seeks = (np.asarray(c) if c.type != pa.bool_() else c.to_numpy(zero_copy_only=False)
                                        for c in batch["rows"].slice(k, 1).flatten().flatten())
            prints, kind = prints.view(np.uint64), np.asarray(batch["kind"])[k]
            met, seekers = np.flatnonzero(met), np.flatnonzero(seeks)
            for some in np.array_split(seekers, len(seekers) // 256 + 1):
                pairs = close(prints[some, None], prints[None, met], kind)
                a, b = root[some[pairs // max(len(met), 1)]], root[met[pairs % max(len(met), 1)]]
                found.append(np.unique(np.stack([a, b], 1)[a != b], axis=0))
        a, b = np.unique(np.concatenate(found), axis=0).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _links_across_slices(members: DataFrame, groups: DataFrame, slice_rows: int) -> DataFrame:
    """Pairs of groups that a link between two slices of a region joins.

    All nodes outside a region's largest group seek links with all its nodes. A part of the
    seekers meets a part of the nodes in one cell, and every such pair meets in some cell.
    """
    region = ["kind", "bits"]
    known = members.join(groups.toDF("print", "root"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    sizes = known.groupBy(*region, "root").agg(F.count(F.lit(1)).alias("size"))
    mixed = sizes.groupBy(*region).agg(F.count(F.lit(1)).alias("groups"), F.sum("size").alias("n"),
                                       F.max(F.struct("size", "root")).alias("largest")).where("groups > 1")
    parts = F.ceil(F.col("n") / slice_rows).cast("int")
    seeking = F.ceil((F.col("n") - F.col("largest.size")) / slice_rows).cast("int")
    placed = known.join(mixed.select(*region, "largest", parts.alias("parts"), seeking.alias("seeking")), region).select(
        *region, "print", "root", "parts", "seeking", F.pmod(F.xxhash64("print"), "parts").cast("int").alias("part"),
        F.when(F.col("root") != F.col("largest.root"), F.pmod(F.xxhash64("print", F.lit(1)), "seeking").cast("int")).alias("seeker"))
    met = F.transform(F.sequence(F.lit(0), F.col("seeking") - 1), lambda k: F.struct(F.col("part").alias("part"), k.alias("seeker")))
    sought = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(k.alias("part"), F.col("seeker").alias("seeker")))
    cells = F.when(F.col("seeker").isNull(), met).otherwise(F.array_union(met, sought))
    rows = placed.select(*region, "print", "root", "part", "seeker", F.explode(cells).alias("cell")).groupBy(*region, "cell").agg(
        F.collect_list(F.struct("root", "print", (F.col("part") == F.col("cell.part")).alias("met"),
                                F.coalesce(F.col("seeker") == F.col("cell.seeker"), F.lit(False)).alias("seeks"))).alias("rows"))
    return rows.select("kind", "rows").mapInArrow(_links_between_groups, "a long, b long")


def group_fingerprints(prints: DataFrame, slice_rows: int = SLICE) -> DataFrame:
    """(fingerprint, root) for every fingerprint that links with another one.

    `prints` has distinct fingerprints in its column `fingerprint`. Two link if they differ in
    at most four bits, and `root` is the smallest one, as a signed long, that links reach.
    """
    spark = prints.sparkSession
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(bits).view(np.int64)))).alias("bits"))
                      for k, bits in enumerate(EQUAL_BITS)))
    members = prints.select(F.col("fingerprint").alias("print"), F.explode(kinds).alias("k")).select("k.kind", "k.bits", "print")
    large = store(spark, members.groupBy("kind", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > slice_rows), "large_regions")
    slices = F.pmod(F.xxhash64("print"), F.ceil(F.coalesce("n", F.lit(1)) / slice_rows))
    near = members.join(large, ["kind", "bits"], "left").groupBy("kind", "bits", slices.alias("slice")).agg(
        F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    links = store(spark, near.select("kind", "prints").mapInArrow(_links_in_slices, "a long, b long").distinct(), "links")
    groups = store(spark, connected_components(links), "groups")
    if large.isEmpty():
        return groups.toDF("fingerprint", "root")
    across = _links_across_slices(members.join(large.drop("n"), ["kind", "bits"]), groups, slice_rows)
    return connected_components(groups.toDF("a", "b").union(across)).toDF("fingerprint", "root")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Every row with its fingerprint and its group: doc_id, fingerprint, component_id.

    `fingerprint` has 16 hexadecimal digits; `component_id` is the smallest doc_id that links of
    at most four differing bits reach. Texts that are NULL, empty or without words have
    fingerprint zero and link like all others. Rows that repeat a doc_id or a text each give a
    row; a NULL doc_id never names a group with other ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = store(spark, fingerprints(docs), "fingerprints")
    nodes = store(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "nodes")
    known = nodes.join(group_fingerprints(nodes.select("fingerprint")), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = known.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = known.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
