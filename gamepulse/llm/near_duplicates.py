"""Groups of near-duplicate documents.

Documents become sets of word shingles.  Equal sets collapse to one node.  Nodes
that share a band of their HyperMinHash signatures are compared: first by the
similarity that the signatures estimate, then exactly on the full sets.  Links
join nodes to components.  Each node first meets one other node, which already
joins large groups; only bands that still hold several components give further
pairs.  A crowded band first compares its nodes with a few of them only; the
signatures of all others are then compared too, which shows the neighbourhoods
in full.  Nodes that stay apart from the rest of their
neighbourhood are compared exactly with all of it, so that no link is lost in a
crowd.  The smallest key of a component names the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.llm import signatures
from gamepulse.session import checkpointed, work_dir

#: Standard errors by which an estimate may fall short before a pair is dismissed.
MARGIN = 5

#: Shingles that one task compares with as many others, about.
BLOCK = 1 << 20

#: Signatures of crowded bands that one task compares with as many others, about.
CROWD = 1 << 14

#: Pairs of signatures that are compared in one go.
SLICE = 1 << 17

_OTHER_ORDER = 0x5851F42D4C957F2D


def sign(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key``, ``n_shingles``, ``node`` (identity of the set, null if empty) and its registers."""
    schema = StructType([docs.schema[key], *StructType.fromDDL("n_shingles long, node long, registers binary").fields])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, values = [], [], []
            for found in signatures.shingle_sets(batch.column(1), shingle):
                sizes.append(len(found))
                nodes.append(int.from_bytes(signatures.digest(found)[:8], "little", signed=True) if len(found) else None)
                values.append(signatures.registers(found).tobytes() if len(found) else None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(values, pa.binary())], names=schema.names)

    return docs.select(key, text).mapInArrow(signed, schema)


def _stack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def shared_bands(nodes: DataFrame) -> DataFrame:
    """``band`` and ``node`` of every band that several nodes share, its three ``hubs``, and whether it is ``crowded``.

    In a crowded band some nodes are not hubs and have more than hubs beside them.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                keys = signatures.band_keys(_stack(part.column(1)))
                owner = np.repeat(part.column(0).to_numpy(), signatures.BANDS)
                yield pa.record_batch([pa.array(keys.ravel()), pa.array(owner)], names=["band", "node"])

    bands = nodes.select("node", "registers").mapInArrow(spread, "band long, node long")
    other = F.col("node").bitwiseXOR(F.lit(_OTHER_ORDER))  # node numbers are random: another order, other hubs
    hubs = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.min(other).alias("other"), F.count(F.lit(1)).alias("n"))
    hubs = hubs.filter("low < high").withColumn("other", F.col("other").bitwiseXOR(F.lit(_OTHER_ORDER)))
    hubs = hubs.select("band", F.array_distinct(F.array("low", "high", "other")).alias("hubs"), "n")
    return bands.join(hubs, "band").select("band", "node", "hubs", (F.col("n") > F.size("hubs") + 1).alias("crowded"))


def first_pairs(shared: DataFrame) -> DataFrame:
    """Each node with the smallest node that it shares a band with, as ``a`` < ``b``.

    The members of a large group mostly meet the same node, so one pair for each
    is enough to join nearly all of them.
    """
    lowest = shared.groupBy("node").agg(F.min(F.get("hubs", F.lit(0))).alias("a"))
    return lowest.filter("a < node").select("a", F.col("node").alias("b"))


def further_pairs(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of nodes that share a band but no component yet, as ``a`` < ``b``.

    A band of few nodes gives all its pairs.  Over all crowded bands, a component
    gives one pair, with a node outside it; ``crowd_pairs`` covers the rest.
    """
    member = F.struct("root", "node")
    labelled = shared.join(roots, "node").select("band", "crowded", member.alias("own"))
    bands = labelled.groupBy("band", "crowded").agg(F.min("own").alias("low"), F.max("own").alias("high")).filter("low.root < high.root")
    met = labelled.join(bands, ["band", "crowded"])
    few = met.filter("not crowded").groupBy("band").agg(F.collect_list("own").alias("others"))  # hubs and one more at most
    few = few.select(F.explode("others").alias("own"), "others").select("own", F.explode("others").alias("other"))
    outside = F.when(F.col("low.root") != F.col("own.root"), F.col("low")).otherwise(F.col("high"))
    crowded = met.filter("crowded").groupBy("own.root").agg(F.min(F.struct(outside.alias("other"), "own")).alias("pair"))
    pairs = few.filter("own.root < other.root").union(crowded.select("pair.own", "pair.other"))
    return pairs.select(F.least("own.node", "other.node").alias("a"), F.greatest("own.node", "other.node").alias("b")).distinct()


def _beside(pairs: DataFrame, facts: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with the facts of both nodes."""
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs.select("a", "b", *(f"{c}_{s}" for c in columns for s in ("a", "b")))


def near_pairs(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs that may be neighbours, and whether they are ``likely`` to reach ``similarity``.

    Two nodes linked with the same third one differ by at most twice what a link
    allows, so pairs up to that distance by their signatures are neighbours.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n = [batch.column(i).to_numpy() for i in (2, 3)]
                small, large = np.minimum(*n), np.maximum(*n)
                estimate = signatures.similarity(_stack(batch.column(4)), _stack(batch.column(5)))
                error = np.sqrt(similarity * (1 - similarity) / np.minimum(small, signatures.BUCKETS))
                likely = (small >= similarity * large) & (estimate >= similarity - MARGIN * error)
                kept = pa.array(likely | (estimate >= 2 * similarity - 1))
                yield batch.select(["a", "b"]).append_column("likely", pa.array(likely)).filter(kept)

    return _beside(pairs, nodes, ["n_shingles", "registers"]).mapInArrow(judge, "a long, b long, likely boolean")


def confirmed_pairs(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have at least ``percent`` in common."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                both = zip(*(signatures.shingle_sets(part.column(i), shingle) for i in (2, 3)), strict=True)
                for i, (x, y) in enumerate(both):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    kept[at + i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return _beside(pairs, texts, ["text"]).mapInArrow(confirm, "a long, b long")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    A checkpoint keeps the size that Spark estimated for its plan, a product over
    all joins; over many rounds of joins that number alone fills the driver.
    """
    written = work_dir(df.sparkSession, "components")
    df.write.parquet(written)
    return df.sparkSession.read.parquet(written)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of links."""
    both = F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x, y in ("ab", "ba")))
    links = _stored(links.select(F.inline(both)))
    roots = links.groupBy("node").agg(F.min("near").alias("root")).select("node", F.least("node", "root").alias("root"))
    roots = _stored(roots)
    while True:
        known = roots.select(F.col("node").alias("near"), F.col("root").alias("near_root"))
        reached = links.join(known, "near").groupBy("node").agg(F.min("near_root").alias("near_root"))
        nearer = roots.join(reached, "node").select("node", "root", F.least("root", "near_root").alias("next"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = _stored(nearer.join(jump, "next", "left").select("node", F.least("next", "beyond").alias("root"), (F.least("next", "beyond") < F.col("root")).alias("moved")))
        roots = moved.select("node", "root")
        if not moved.filter("moved").head(1):
            return roots


def widened(roots: DataFrame, pairs: DataFrame) -> DataFrame:
    """``roots`` with ``wider``, the root after ``pairs`` have merged components (null where none do).

    Only pairs between components count, and each two components once, so pairs
    inside a large group add nothing to the work.
    """
    for side in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side)
    between = pairs.filter("root_a != root_b").select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
    merged = components(between.distinct()).select(F.col("node").alias("root"), F.col("root").alias("wider"))
    return roots.join(merged, "root", "left").select("node", "root", "wider")


def _dealt(rows: DataFrame, own: str, other: str) -> GroupedData:
    """``rows`` in blocks of their ``pool``, each with every block of the other side."""
    place = F.pmod(F.xxhash64("node"), own).cast("int").alias(own)
    every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
    kept = [c for c in rows.columns if c not in (own, other)]
    return rows.select(*kept, place, every).groupBy("pool", "blocks", "stray_blocks")


def _no_pairs() -> pa.Table:
    return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})


def _crowd_pairs(strays: pa.Table, others: pa.Table, similarity: float) -> pa.Table:
    """Pairs of one band that may reach ``similarity``, as many as it takes to connect their areas."""
    others = others.sort_by("band")
    bands = others["band"].to_numpy()
    first, last = (np.searchsorted(bands, strays["band"].to_numpy(), side) for side in ("left", "right"))
    sides = [(t["node"].to_numpy(), t["n_shingles"].to_numpy(), _stack(t["sketch"].combine_chunks())) for t in (strays, others)]
    (node, size, sketch), (other_node, other_size, other_sketch) = sides
    _, label = np.unique(np.concatenate([strays["area"].to_numpy(), others["area"].to_numpy()]), return_inverse=True)
    total = np.concatenate([[0], np.cumsum(last - first)])
    found, at = [], 0
    while at < len(node):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + SLICE, "right")) - 1)
        count = (last - first)[at:stop]
        a = np.repeat(np.arange(at, stop), count)
        b = np.arange(count.sum()) + np.repeat(first[at:stop] - total[at:stop] + total[at], count)
        apart = label[a] != label[len(node) + b]
        a, b = a[apart], b[apart]
        small, large = np.minimum(size[a], other_size[b]), np.maximum(size[a], other_size[b])
        close = small >= similarity * large
        a, b, small = a[close], b[close], small[close]
        likely = signatures.sketches_agree(sketch[a], other_sketch[b], small, similarity, MARGIN)
        for x, y in zip(a[likely].tolist(), b[likely].tolist(), strict=True):
            if label[x] != label[len(node) + y]:
                label[label == label[len(node) + y]] = label[x]
                found.append((node[x], other_node[y]))
        at = stop
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def crowd_pairs(shared: DataFrame, areas: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame | None:
    """Pairs that connect areas whose nodes meet in crowded bands only, or None if there is no such band.

    All nodes of a crowded band outside its largest area are compared with every
    node of the band by their sketches, in blocks of bounded size; small bands
    share a block.
    """
    entries = checkpointed(shared.filter("crowded").select("band", "node").join(areas.select("node", "area"), "node"))
    parts = entries.groupBy("band", "area").agg(F.count(F.lit(1)).alias("n"))
    crowds = parts.groupBy("band").agg(F.max(F.struct("n", "area")).alias("main"), F.sum("n").alias("n")).filter("n > main.n")
    crowds = checkpointed(crowds)
    total = crowds.agg(F.sum("n")).first()[0]
    if total is None:
        return None

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = [row.tobytes() for row in signatures.sketches(_stack(batch.column(2)))]
                yield pa.record_batch([*batch.columns[:2], pa.array(packed, pa.binary())], names=["node", "n_shingles", "sketch"])

    sketches = nodes.select("node", "n_shingles", "registers").mapInArrow(sketch, "node long, n_shingles long, sketch binary")
    blocks, stray_blocks = (F.ceil(n / CROWD).cast("int") for n in (F.col("n"), F.col("n") - F.col("main.n")))
    pool = F.when(F.col("n") <= CROWD, F.pmod("band", F.lit(total // CROWD + 1))).otherwise(F.col("band"))
    crowds = crowds.select("band", F.col("main.area").alias("main"), pool.alias("pool"), blocks.alias("blocks"), stray_blocks.alias("stray_blocks"))
    members = checkpointed(entries.join(crowds, "band").join(sketches, "node"))

    def compare(strays: pa.Table, others: pa.Table) -> pa.Table:
        return _crowd_pairs(strays, others, similarity) if strays.num_rows and others.num_rows else _no_pairs()

    strays = _dealt(members.filter("area != main"), "stray_blocks", "blocks")
    return strays.cogroup(_dealt(members, "blocks", "stray_blocks")).applyInArrow(compare, "a long, b long")


def _stray_links(strays: pa.Table, others: pa.Table, shingle: int, percent: int) -> pa.Table:
    """Links of each stray with nodes of other components, one for each component."""
    sets = list(signatures.shingle_sets(others["text"].combine_chunks(), shingle))
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    nodes, roots = others["node"].to_numpy(), others["root"].to_numpy()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    own = signatures.shingle_sets(strays["text"].combine_chunks(), shingle)
    for node, root, own_set in zip(strays["node"].to_numpy(), strays["root"].to_numpy(), own, strict=True):
        first, last = np.searchsorted(values, own_set), np.searchsorted(values, own_set, "right")
        count = last - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        shared = np.bincount(owners[at], minlength=len(sets))
        linked = np.flatnonzero((100 * shared >= percent * (len(own_set) + sizes - shared)) & (roots != root))
        linked = linked[np.unique(roots[linked], return_index=True)[1]]
        found.append((np.full(len(linked), node), nodes[linked]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def stray_links(areas: DataFrame, nodes: DataFrame, texts: Callable[[DataFrame], DataFrame], shingle: int, percent: int) -> DataFrame | None:
    """Links that candidates did not show, or None if no node can have one.

    ``areas`` gives the ``root`` and the neighbourhood of each node, and whether
    crowded bands have ``grown`` it.  Nodes outside the largest component
    of theirs are compared exactly with every node in it, in blocks of bounded
    size; small neighbourhoods share a block.
    """
    areas = checkpointed(areas.join(nodes.select("node", "n_shingles"), "node"))
    parts = areas.groupBy("area", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), F.max("grown").alias("grown"))
    largest = F.max(F.struct("n", "root", "size"))
    crowds = parts.groupBy("area").agg(largest.alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.max("grown").alias("grown"))
    crowds = crowds.filter("(n > 2 or grown) and n > main.n")  # two nodes have been compared already unless they met later
    total = crowds.agg(F.sum("size")).first()[0]
    if total is None:
        return None
    blocks, stray_blocks = (F.ceil(size / BLOCK).cast("int") for size in (F.col("size"), F.col("size") - F.col("main.size")))
    pool = F.when(F.col("blocks") == 1, F.pmod("area", F.lit(total // BLOCK + 1))).otherwise(F.col("area"))
    crowds = crowds.select("area", F.col("main.root").alias("main"), blocks.alias("blocks"), stray_blocks.alias("stray_blocks"))
    members = areas.join(crowds, "area").withColumn("pool", pool)
    members = checkpointed(members.join(texts(members.select("node")), "node"))

    def compare(strays: pa.Table, others: pa.Table) -> pa.Table:
        if not strays.num_rows or not others.num_rows:
            return _no_pairs()
        return _stray_links(strays, others, shingle, percent)

    members = members.select("node", "root", "main", "text", "pool", "blocks", "stray_blocks")
    strays = _dealt(members.filter("root != main"), "stray_blocks", "blocks")
    return strays.cogroup(_dealt(members, "blocks", "stray_blocks")).applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 75) -> DataFrame:
    """Per document ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle``-word shingles have at
    least ``percent`` of their union in common; ``component_id`` is the smallest
    key reachable over links and ``kept`` marks that document.  A text shorter
    than a shingle counts as one; null and empty texts are linked with nothing
    and kept, and so are rows without a key (their ``component_id`` is null).
    Rows that repeat a key form one document.
    """
    signed = checkpointed(sign(docs, key, text, shingle).withColumn("node", F.when(F.col(key).isNotNull(), F.col("node"))))
    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.min(key).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    nodes = checkpointed(nodes)
    shared = checkpointed(shared_bands(nodes))

    def texts(wanted: DataFrame) -> DataFrame:
        keys = wanted.distinct().join(nodes.select("node", F.col("first").alias(key)), "node")
        return docs.select(key, F.col(text).alias("text")).join(keys, key).select("node", "text").dropDuplicates(["node"])

    def linked(near: DataFrame) -> DataFrame:
        likely = near.filter("likely").select("a", "b")
        ends = reduce(DataFrame.union, (likely.select(F.col(s).alias("node")) for s in ("a", "b")))
        return checkpointed(confirmed_pairs(likely, texts(ends), shingle, percent))

    first = checkpointed(near_pairs(first_pairs(shared), nodes, percent / 100))
    roots = nodes.select("node").join(components(linked(first)), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    roots = _stored(roots)
    further = checkpointed(near_pairs(further_pairs(shared, roots), nodes, percent / 100))
    roots = _stored(widened(roots, linked(further)).select("node", F.coalesce("wider", "root").alias("root")))
    near = first.union(further)
    area = F.coalesce("wider", "root").alias("area")
    areas = _stored(widened(roots, near.select("a", "b")).select("node", "root", area, F.lit(False).alias("grown")))
    beyond = crowd_pairs(shared, areas, nodes, percent / 100)
    if beyond is not None:
        joined = widened(areas.select("node", F.col("area").alias("root")), checkpointed(beyond)).select("node", area, F.col("wider").isNotNull().alias("grown"))
        areas = areas.select("node", "root").join(joined, "node")
    more = stray_links(areas, nodes, texts, shingle, percent)
    if more is not None:
        roots = widened(roots, more).select("node", F.coalesce("wider", "root").alias("root"))
    named = nodes.select("node", "first").join(roots, "node")
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "root").select("node", "component_id")
    component = F.coalesce("component_id", key)
    return signed.select(key, "n_shingles", "node").join(groups, "node", "left").select(
        key, "n_shingles", component.alias("component_id"), F.coalesce(F.col(key) == component, F.lit(True)).alias("kept")
    )
