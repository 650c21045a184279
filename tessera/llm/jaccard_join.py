"""Exact near-duplicate join of word-shingle sets under the Jaccard metric.

Two texts link when their sets are similar enough.  Whole documents are poor pivots here: nearly all pairs of texts
are at distance 1, so every region would need all documents.  The join therefore goes to where distances differ.

1. The space of shingle hashes is halved again and again.  If two sets are within the radius, so are their parts in at
   least one half; once both parts together are too small for a difference within the radius, they are equal.  Such
   small parts are the keys of a set: linked sets share a key, unrelated ones do not.
2. The sets with a key are cut into chains wherever their sizes leave a gap that no link crosses.  The first set of a
   chain is the pivot of the others.  A pivot and its sets form a region; a set lies in
   several regions if its keys have several pivots, so linked sets always meet in one.  A region is cut into windows of
   sizes, each set being copied into the next window too, since linked sets differ little in size.  In a window, how
   the shingles spread over 1024 bins bounds each distance from below, and separates what cannot be linked.
3. In what remains of a region every set is reduced to its difference from the centre, the shingles that most of its sets have.  By the
   triangle inequality sets near the centre link to the nearest one without being compared.  The differences also tell
   how far apart any two sets are: one task follows the links of a region from set to set, leaving out what it has
   already reached.  In a region too large for that, any other link needs common differences among the rarest of both
   sets; each such difference makes a smaller region, joined the same way.

No step makes rows for the pairs of a group's members.  The rows of a key, two numbers each, stream through one task
in order, which holds one of them at a time; a window's bins and a region's differences are held by one task.  A window
of more than ``LARGEST_WINDOW`` sets is not separated: its sets stay with the region's pivot.  Regions with more than
``LARGEST_REGION`` differences are divided before a task holds them.  All other steps are groupings and equality joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import textblocks
from tessera.llm.components import components
from tessera.session import ensure_checkpoint_dir, run_dir, scratch_dir, table_path


BINS = 1024
LARGEST_WINDOW = 4096  # separation compares the sets of a window with each other
LARGEST_REGION = 1 << 21  # differences that one task holds at once; every set counts as 64 more


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted distinct shingles of a block's texts, and the range of each text in them."""
    for block in textblocks.blocks(column):
        words = textblocks.words(block)
        hashes = textblocks.range_hashes(block.data, words.starts, words.ends)
        shingles, text = textblocks.shingle_hashes(hashes, words.firsts, size)
        yield textblocks.distinct(shingles >> np.uint64(16), text, block.rows)


def part_keys(shingles: np.ndarray, firsts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys (below 2**48) of all sets, and the set of each.

    A part of the space gives a key if the set has at most ``largest`` shingles in it, the most that two parts within
    the radius can have together without a difference, and enough in the part above for another set to have more.
    """
    largest = math.ceil(100 / (100 - percent)) - 1
    enough = math.ceil(percent * (largest + 1) / 100)
    codes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(textblocks.mix(shingles), dtype=np.uint64)])
    owner = np.arange(len(firsts) - 1)
    start, end = firsts[:-1], firsts[1:]
    keys, owners = [], []
    for bit in range(47, -2, -1):
        filled = end > start
        start, end, owner = start[filled], end[filled], owner[filled]
        small = end - start <= largest
        keys.append(textblocks.mix(codes[end[small]] - codes[start[small]]) >> np.uint64(16))
        owners.append(owner[small])
        split = end - start >= enough
        if bit < 0 or not split.any():
            break
        start, end, owner = start[split], end[split], owner[split]
        zeros = np.concatenate([[0], np.cumsum((shingles >> np.uint64(bit)) & np.uint64(1) == 0)])
        middle = start + zeros[end] - zeros[start]
        start, end, owner = np.concatenate([start, middle]), np.concatenate([middle, end]), np.concatenate([owner, owner])
    keys, bounds = textblocks.distinct(np.concatenate(keys), np.concatenate(owners), len(firsts) - 1)
    return keys, bounds


def _bins(shingles: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """How many shingles of each set fall in each of ``BINS`` parts of the space, up to 255."""
    part = (shingles >> np.uint64(38)).astype(np.int64)
    counts = (np.bincount(part[start:end], minlength=BINS) for start, end in zip(firsts[:-1], firsts[1:]))
    return pa.array([np.minimum(own, 255).astype(np.uint8).tobytes() for own in counts], pa.binary())


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(values.astype(np.int64)))


def _set_codes(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A number for each whole set, equal for equal sets."""
    codes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(textblocks.mix(shingles), dtype=np.uint64)])
    return textblocks.mix(codes[firsts[1:]] - codes[firsts[:-1]]).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for shingles, firsts in shingle_sets(batch.column("text"), size):
            rows = len(firsts) - 1
            columns = [batch.column("doc_id").slice(first, rows), pa.array(np.diff(firsts)), pa.array(_set_codes(shingles, firsts)), _bins(shingles, firsts), _lists(*part_keys(shingles, firsts, percent))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "code", "bins", "keys"])
            first += rows


def _pivots(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of a chain's first node and each other node, from rows sorted by key, size and node."""
    last = (-1, 0, 0)
    for batch in batches:
        keys, sizes, nodes = (batch.column(name).to_numpy() for name in ("key", "n", "node"))
        if not len(keys):
            continue
        apart = np.append(True, (keys[1:] != keys[:-1]) | (100 * sizes[:-1] < percent * sizes[1:]))
        begins = np.flatnonzero(apart)
        pivots = nodes[begins]
        if keys[0] == last[0] and 100 * last[1] >= percent * sizes[0]:
            pivots[0] = last[2]
        last = (keys[-1], sizes[-1], pivots[-1])
        pivots = np.repeat(pivots, np.diff(np.append(begins, len(keys))))
        other = pivots != nodes
        pairs = np.unique(np.column_stack([pivots[other], nodes[other]]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["pivot", "node"])


def _separate(sizes: np.ndarray, bins: np.ndarray, percent: int) -> list[np.ndarray]:
    """The members of a window in groups of two or more between which no link is possible."""
    groups, left = [], np.arange(len(sizes))
    bins = bins.astype(np.int16)
    while len(left) > 1:
        group, waiting, left = [left[0]], [left[0]], left[1:]
        while waiting and len(left):
            own = waiting.pop()
            least = np.abs(bins[left] - bins[own]).sum(1, dtype=np.int64)
            linked = (100 + percent) * least <= (100 - percent) * (sizes[left] + sizes[own])
            found = left[linked]
            group += found.tolist()
            waiting += found.tolist()
            left = left[~linked]
        if len(group) > 1:
            groups.append(np.array(group))
    return groups


def _windows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Members with their group's first as pivot, from rows sorted by region and window."""

    def separated(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        codes, sizes = table["code"].to_numpy(), table["n_shingles"].to_numpy()
        bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(-1, BINS)
        window = np.column_stack([table["region"].to_numpy(), table["window"].to_numpy()])
        begins = np.append(np.flatnonzero(np.append(True, (window[1:] != window[:-1]).any(1))), len(codes))
        out = []
        for start, end in zip(begins[:-1], begins[1:]):
            for group in _separate(sizes[start:end], bins[start:end], percent) if end - start > 1 else ():
                members = codes[start + group]
                out.append((np.full(len(members), members.min()), members))
        return out

    kept: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = [table[name][-1].as_py() for name in ("region", "window")]
        if kept is not None:
            table = pa.concat_tables([kept, table])
        open_rows = (table["region"].to_numpy() == last[0]) & (table["window"].to_numpy() == last[1])
        done = int(np.argmax(open_rows))
        kept = table.slice(done)
        yield from _memberships(separated(table.slice(0, done)) if done else [])
    if kept is not None:
        yield from _memberships(separated(kept))


def _memberships(groups: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if groups:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*groups)], ["region", "node"])


def separate(placed: DataFrame, sketches: DataFrame, percent: int, largest: int, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``region`` and ``node`` of all sets that may link, from the sets (``code``) of each ``region``.

    ``sketches`` has the ``n_shingles`` and ``bins`` of every set.  Windows of more than ``largest`` sets are kept whole.
    """
    window = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("int")
    windows = placed.join(sketches, "code").withColumn("window", F.explode(F.array(window, window - 1)))
    crowded = save(windows.groupBy("region", "window").count().where(F.col("count") > largest).select("region", "window"), "crowded")
    whole = windows.join(crowded, ["region", "window"], "left_semi").select("region", F.col("code").alias("node"))
    others = windows.join(crowded, ["region", "window"], "left_anti").repartition("region", "window").sortWithinPartitions("region", "window")
    others = others.select("region", "window", "code", "n_shingles", "bins").mapInArrow(partial(_windows, percent=percent), "region long, node long")
    return others.unionByName(whole).where("region <> node").distinct()


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for shingles, firsts in shingle_sets(batch.column("text"), size):
            rows = len(firsts) - 1
            yield pa.RecordBatch.from_arrays([batch.column("code").slice(first, rows), pa.array(_set_codes(shingles, firsts)), _lists(shingles, firsts)], ["code", "found", "shingles"])
            first += rows


def _difference(left: str | Column, right: str | Column) -> Column:
    return F.concat(F.array_except(left, right), F.array_except(right, left))


def _nearest(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with their region's ``nearest`` to what all are measured from, and whether they are ``near`` enough.

    By the triangle inequality, near sets are linked to the nearest one.
    """
    far = (100 + percent) * F.size("rest") - (100 - percent) * F.col("n")  # two sets with a sum of at most 0 are linked
    measured = members.withColumn("far", far)
    nearest = measured.groupBy("region").agg(F.min(F.struct("far", "node")).alias("nearest"))
    return measured.join(nearest, "region").select(*members.columns, "nearest.node", (F.col("far") + F.col("nearest.far") <= 0).alias("near")).toDF(*members.columns, "nearest", "near")


def _near_links(members: DataFrame) -> DataFrame:
    return members.where("near and node <> nearest").select(F.col("node").alias("a"), F.col("nearest").alias("b"))


def _reached(region: pa.Table, percent: int) -> pa.Table:
    """Links ``a``-``b`` that connect what links connect in a region held by one task."""
    nodes, sizes = region["node"].to_numpy(), region["n"].to_numpy()
    rests = region["rest"].combine_chunks()
    lengths = rests.value_lengths().to_numpy()
    shingles = np.unique(rests.flatten().to_numpy(), return_inverse=True)[1]
    firsts = np.append(0, np.cumsum(lengths))
    holders = np.repeat(np.arange(len(nodes)), lengths)[np.argsort(shingles, kind="stable")]
    begins = np.append(0, np.cumsum(np.bincount(shingles)))  # of each shingle's holders
    links, waiting, left = [], [], np.arange(len(nodes))
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        own = waiting.pop()
        shared = [holders[begins[shingle] : begins[shingle + 1]] for shingle in shingles[firsts[own] : firsts[own + 1]]]
        common = np.bincount(np.concatenate(shared), minlength=len(nodes))[left] if shared else 0
        apart = lengths[own] + lengths[left].astype(np.int64) - 2 * common
        linked = (100 + percent) * apart <= (100 - percent) * (sizes[own].astype(np.int64) + sizes[left])
        links.append(np.column_stack([np.full(linked.sum(), own), left[linked]]))
        waiting += left[linked].tolist()
        left = left[~linked]
    found = nodes[np.concatenate(links)] if links else np.empty((0, 2), np.int64)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def region_links(members: DataFrame, percent: int, save: Callable[[DataFrame, str], DataFrame], largest: int = LARGEST_REGION) -> DataFrame:
    """Links ``a``-``b`` that connect all sets that any chain of links inside a region connects.

    ``members`` has ``region``, ``node``, the set's size ``n`` and its ``rest``: its difference from a set that the
    region's members share.  Regions whose sets are all connected by links to such sets, in whatever region, are done
    at once, and those of at most ``largest`` differences by one task each.  Every round at least halves the largest of
    the others, so rounds end.
    """

    def reached(region: pa.Table) -> pa.Table:
        return _reached(region, percent)

    links = save(_near_links(_nearest(members, percent)).distinct(), "links")
    labelled = members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_regions = labelled.groupBy("region").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = save(labelled.join(open_regions.select("region", "members"), "region"), "open")
    while not members.isEmpty():
        crowded = save(members.groupBy("region").agg(F.sum(F.size("rest") + 64).alias("held")).where(F.col("held") > largest).select("region"), "crowded")
        held = members.join(crowded, "region", "left_anti").select("region", "node", "n", "rest")
        links = links.unionByName(save(held.groupBy("region").applyInArrow(reached, "a long, b long"), "reached"))
        if crowded.isEmpty():
            break
        members = members.join(crowded, "region", "left_semi")
        frequent = members.select("region", "members", F.explode("rest").alias("shingle")).groupBy("region", "members", "shingle").count().where("2 * count > members")
        centres = frequent.groupBy("region").agg(F.collect_list("shingle").alias("centre"))  # at most twice a mean difference
        rest = F.when(F.col("centre").isNull(), F.col("rest")).otherwise(_difference("rest", "centre"))
        centred = members.join(centres, "region", "left").select("region", "node", "component", "n", rest.alias("rest"))
        centred = save(_nearest(centred, percent), "centred")
        links = links.unionByName(_near_links(centred))

        spare = F.floor(F.col("n") * (100 - percent) / percent) + 1 - F.size("rest")
        rests = centred.select("region", "node", "component", "near", spare.alias("spare"), F.explode("rest").alias("shingle"))
        joined = F.bool_and("near") | (F.min("component") == F.max("component"))
        shared = rests.groupBy("region", "shingle").agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("code"), joined.alias("joined")).where("count > 1")
        listed = rests.join(shared, ["region", "shingle"]).groupBy("region", "node", "spare").agg(F.sort_array(F.collect_list(F.struct("count", "code", "joined"))).alias("shared"))
        most = F.greatest(F.col("spare") + F.size("shared"), F.lit(0)).cast("int")  # shingles of its own come first
        rarest = F.array_distinct(F.filter(F.slice("shared", 1, most), lambda own: ~own["joined"]))  # shingles of the same sets make one region
        inner = listed.select("region", "node", F.explode(rarest).alias("own"))
        inner = save(inner.select(F.xxhash64("region", "own.count", "own.code").alias("inner"), "region", "node"), "inner")
        same = inner.groupBy("inner").agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("code")).where("count > 1")
        once = same.groupBy("count", "code").agg(F.min("inner").alias("inner")).select("inner", F.col("count").alias("members"))  # the same sets may meet in many regions
        members = inner.join(once, "inner").join(centred.select("region", "node", "component", "n", "rest"), ["region", "node"])
        members = save(members.select(F.col("inner").alias("region"), "members", "node", "component", "n", "rest"), "members")
    return links


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, largest_window: int = LARGEST_WINDOW, largest_region: int = LARGEST_REGION, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, of every document.

    A text's set has its distinct runs of ``words`` words, lower-cased; a shorter text is one shingle.  Two texts link
    when the common shingles are at least ``percent`` percent of all that either has.  A text without words links with
    nothing and is its own component.  Documents without an id take part; a component of only such has a null id.

    Steps are written to ``folder``, by default a new one, which the result is read from.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    folder = folder or run_dir(spark, "near_duplicates")
    saved = iter(range(1 << 30))

    def save(rows: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{next(saved):03d}-{name}"
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    texts = documents.select("doc_id", "text")
    described = texts.mapInArrow(partial(_describe, size=words, percent=percent), "doc_id long, n_shingles long, code long, bins binary, keys array<long>")
    described = save(described.withColumn("node", F.monotonically_increasing_id()), "described")
    keys = described.select("node", F.col("n_shingles").cast("int").alias("n"), F.explode("keys").alias("key"))
    keys = keys.repartition("key").sortWithinPartitions("key", "n", "node")
    placed = keys.mapInArrow(partial(_pivots, percent=percent), "pivot long, node long").distinct()
    codes = described.select("node", "code")  # equal sets are one member of a region
    placed = placed.join(codes, "node").select("pivot", F.col("code").alias("other")).join(codes.withColumnRenamed("node", "pivot"), "pivot")
    placed = save(placed.where("code <> other").select(F.col("code").alias("region"), F.col("other").alias("code")).distinct(), "placed")

    sketches = described.where("n_shingles > 0").groupBy("code").agg(F.first("n_shingles").alias("n_shingles"), F.first("bins").alias("bins"))
    placed = placed.unionByName(placed.select("region", F.col("region").alias("code")).distinct())
    placed = save(separate(placed, sketches, percent, largest_window, save), "near")

    used = placed.select("node").union(placed.select("region")).distinct().withColumnRenamed("node", "code")
    used = described.select("code", "doc_id", "n_shingles").join(used, "code").groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    used = save(used, "used")
    used = texts.alias("t").join(used.alias("u"), F.col("t.doc_id").eqNullSafe(F.col("u.doc_id"))).select("code", "text")
    sets = used.mapInArrow(partial(_sets, size=words), "code long, found long, shingles array<long>").where("code = found")
    sets = save(sets.select(F.col("code").alias("node"), "shingles").dropDuplicates(["node"]), "sets")

    pivots = sets.select(F.col("node").alias("region"), F.col("shingles").alias("pivot"))
    others = placed.join(sets, "node").join(pivots, "region").select("region", "node", F.size("shingles").alias("n"), _difference("shingles", "pivot").alias("rest"))
    own = placed.select("region").distinct().join(sets.withColumnRenamed("node", "region"), "region")
    own = own.select("region", F.col("region").alias("node"), F.size("shingles").alias("n"), F.array().cast("array<long>").alias("rest"))
    links = region_links(save(others.unionByName(own), "members"), percent, save, largest_region)

    groups = components(links).withColumnRenamed("node", "code")
    grouped = described.select("doc_id", "n_shingles", "code").join(groups, "code", "left")
    grouped = grouped.select("doc_id", "n_shingles", F.coalesce("component", "code").alias("component"))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.where("n_shingles > 0").join(smallest, "component").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(grouped.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates, and of each group of them the one with the smallest id.

    Rows that repeat an id are kept or dropped together.  Documents without an id are kept.
    """
    spark = documents.sparkSession
    kept = f"{run_dir(spark, 'near_duplicates')}/dropped"
    with scratch_dir(spark, "near_duplicates") as steps:
        dropped = near_duplicates(documents, words, percent, folder=steps).where("doc_id <> component_id").select("doc_id").distinct()
        dropped.write.parquet(kept)
    return documents.join(spark.read.parquet(kept), "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=3, percent=90)
