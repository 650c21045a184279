"""Neighbourhood recommenders: similarities, candidate lists, serving.

The similarity of two items is the sum, over every pair of training rows of
one user (one row for each item), of the smaller rating, divided by the sum
of the two items' mean ratings; user similarity swaps the roles.  It is not
a Jaccard index and can exceed 1.

Scale notes:

* Training rows are first counted per (key, other, rating), so a user who
  re-rated the same meal many times is compared once with a multiplicity.
* Nodes are dealt into blocks, and every two blocks meet in one task, which
  has all that its pairs need: pairs are summed there and never shuffled.
* Candidate lists take only each node's nearest.  For them a task keeps one
  block and reads the stored others one after the other, so that disk grows
  with the ratings alone.  The whole pair matrix, which grows with the square
  of a popular meal's raters, is made only when asked for.
* Candidate lists join every rated item only to its top ``n`` neighbours
  (and, user-based, every neighbour to its first ``n`` items).  With the
  list order used here that pruning is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tessera.operators.ranking import materialize, top_n_per_group
from tessera.operators.sets import remove_one_per_match
from tessera.plans.reviews import ReviewPipeline, TIME_SPLIT_SQL, activity_filter, read_menu
from tessera.schemas import columns
from tessera.session import run_dir
from tessera.sources.files import write_lines

SIM_SCHEMA = columns("src int, dst int, sim double")
LIST_SCHEMA = columns("user int, pos int, item int, score double")
DEFAULT_KS = (10, 20, 30, 40, 50)
BLOCK_ROWS = 1_000_000  # rows of the nodes that one group compares others with
LEAST_GROUPS = 24
LEAST_BLOCKS = 48
STEP_PAIRS = 1_000_000  # pairs of rows compared at once
RATERS_PER_TASK = 20_000  # rated items that one task, on average, turns into up to ``n`` candidates each


def _closest(sims: np.ndarray, sizes: np.ndarray, nearest: int) -> np.ndarray:
    """Places of the most similar, equal ones in their order, until their sizes add up to ``nearest``."""
    close = np.arange(len(sims))
    if len(sims) > nearest:  # every size is 1 or more
        close = np.flatnonzero(sims >= np.partition(sims, -nearest)[-nearest])
    close = close[np.argsort(-sims[close], kind="stable")]
    return close[np.cumsum(sizes[close]) - sizes[close] < nearest]


def _compare(sources: pa.Table, others: pa.Table, nearest: int | None, by_rows: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """The source, the others, their similarities and their sizes for every node of ``sources``."""
    sources, others = sources.sort_by("_node"), others.sort_by("_via")
    via, rating, times, means = (others[name].to_numpy() for name in ("_via", "rating", "_times", "_mean"))
    nodes, firsts, place = np.unique(others["_node"].to_numpy(), return_index=True, return_inverse=True)
    means = means[firsts]
    sizes = np.bincount(place, times, len(nodes)).astype(int) if by_rows else np.ones(len(nodes), int)
    own_node, own_via, own_rating, own_times, own_mean = (sources[name].to_numpy() for name in ("_node", "_via", "rating", "_times", "_mean"))
    starts, ends = np.searchsorted(via, own_via, "left"), np.searchsorted(via, own_via, "right")
    begins = np.unique(own_node, return_index=True)[1]
    for first, last in zip(begins, np.append(begins[1:], len(own_node))):
        total, met = np.zeros(len(nodes)), np.zeros(len(nodes), bool)
        steps = np.flatnonzero(np.diff(np.cumsum(ends[first:last] - starts[first:last]) // STEP_PAIRS)) + 1
        for rows in np.split(np.arange(first, last), steps):
            lengths = ends[rows] - starts[rows]
            own = np.repeat(rows, lengths)
            other = np.arange(len(own)) + np.repeat(starts[rows] - np.cumsum(lengths) + lengths, lengths)
            shared = np.minimum(own_rating[own], rating[other]) * (own_times[own] * times[other])
            total += np.bincount(place[other], shared, len(nodes))
            met[place[other]] = True
        found = np.flatnonzero(met)
        found = found[nodes[found] != own_node[first]]
        sims = total[found] / (own_mean[first] + means[found])
        if nearest is not None:
            close = _closest(sims, sizes[found], nearest)
            found, sims = found[close], sims[close]
        yield np.repeat(own_node[first : first + 1], len(found)), nodes[found], sims, sizes[found]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of a task as one row with a list per column."""
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.concat_arrays(column.chunks)) for column in table.columns]
        yield pa.RecordBatch.from_arrays(lists, table.column_names)


def _nearest(values: DataFrame, schema: StructType, count: int, nearest: int, by_rows: bool) -> DataFrame:
    """The nearest of every node: each task has one block of nodes and reads all blocks, some at a time."""
    parts, least, names = max(LEAST_BLOCKS, math.ceil(count / BLOCK_ROWS)), BLOCK_ROWS, values.columns
    dealt = values.repartitionById(parts, F.pmod(F.xxhash64("_node"), F.lit(parts)).cast("int"))
    blocks = materialize(dealt.mapInArrow(_packed, StructType([StructField(field.name, ArrayType(field.dataType)) for field in values.schema])))
    own = blocks.select(*(F.col(name).alias(f"own{name}") for name in names))

    def unpacked(batch: pa.RecordBatch, row: int, prefix: str) -> pa.Table:
        return pa.table({name: batch.column(prefix + name)[row].values for name in names})

    def merged(best: list[tuple[np.ndarray, ...]], sources: pa.Table, others: list[pa.Table]) -> list[tuple[np.ndarray, ...]]:
        known = {one[0][0]: one for one in best}
        for found in _compare(sources, pa.concat_tables(others), nearest, by_rows):
            if len(found[0]):
                if found[0][0] in known:
                    found = tuple(np.concatenate(both) for both in zip(known[found[0][0]], found))
                    order = np.argsort(found[1], kind="stable")
                    order = order[_closest(found[2][order], found[3][order], nearest)]
                    found = tuple(column[order] for column in found)
                known[found[0][0]] = found
        return list(known.values())

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, best, waiting, size = None, [], [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                if sources is None:
                    sources = unpacked(batch, row, "own")
                waiting.append(unpacked(batch, row, ""))
                size += len(waiting[-1])
                if size >= least:
                    best, waiting, size = merged(best, sources, waiting), [], 0
        if waiting:
            best = merged(best, sources, waiting)
        if best:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in list(zip(*best))[:3]], schema.names)

    # the hint has every task read the blocks where they are stored, with one block of its own
    return blocks.coalesce(1).crossJoin(own.hint("shuffle_replicate_nl")).mapInArrow(compared, schema)


def similarity(rows: DataFrame, via: str, node: str, nearest: int | None = None, by_rows: bool = False) -> DataFrame:
    """Pairwise min-over-mean-sum similarity of ``node`` values sharing a ``via`` value.

    Returns ``(src, dst, sim)`` in both directions.  With ``nearest``, only the ``nearest`` most similar ones of a
    ``src`` are returned (the smaller ``dst`` first among equals), or with ``by_rows`` as many as have that many rows.
    """
    rows = rows.where(F.col(node).isNotNull() & F.col("rating").isNotNull())
    means = rows.groupBy(node).agg(F.avg("rating").alias("_mean"))
    counted = rows.where(F.col(via).isNotNull()).groupBy(via, node, "rating").agg(F.count(F.lit(1)).alias("_times"))
    count = counted.count()
    values = counted.join(means, node).select(F.col(node).alias("_node"), F.col(via).alias("_via"), F.col("rating").cast("double"), "_times", "_mean")
    kind = rows.schema[node].dataType
    schema = StructType([StructField("src", kind), StructField("dst", kind), StructField("sim", DoubleType())])
    if nearest is not None:
        return _nearest(values, schema, count, nearest, by_rows)

    others = math.ceil(max(1, count) / BLOCK_ROWS)
    sources = max(others, math.ceil(LEAST_GROUPS / others))

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("_node"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = values.select("*", F.lit(True).alias("_source"), part(sources).alias("_a"), every(others).alias("_b"))
    right = values.select("*", F.lit(False).alias("_source"), every(sources).alias("_a"), part(others).alias("_b"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        table = pa.Table.from_batches(batches)
        for found in _compare(table.filter(table["_source"]), table.filter(pc.invert(table["_source"])), None):
            waiting, size = [*waiting, found[:3]], size + len(found[0])
            if size >= STEP_PAIRS // 10:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*waiting)], schema.names)
                waiting, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*waiting)], schema.names)

    return left.unionByName(right).repartition(2 * sources * others, "_a", "_b").groupBy("_a", "_b").applyInArrow(compared, schema)


def item_similarity(train: DataFrame, nearest: int | None = None) -> DataFrame:
    """Similarity of every pair of items co-rated by a user (all training users), or of the ``nearest`` of each item."""
    return similarity(train, "user", "item", nearest)


def user_similarity(train: DataFrame, min_rated: int = 1, nearest: int | None = None, by_rows: bool = False) -> DataFrame:
    """Similarity of every pair of active users with a common item, or of the ``nearest`` of each user.

    With ``by_rows``, the most similar users are returned until they have ``nearest`` rated rows together.
    """
    return similarity(activity_filter(train, "user", min_rated), "item", "user", nearest, by_rows)


def item_candidates(train: DataFrame, sims: DataFrame, min_rated: int = 1, n: int = 50,
                    distinct: bool = False) -> DataFrame:
    """Per user, the top ``n`` candidates: one per (rated row, neighbour), scored by that similarity.

    Repeats and already-rated items stay.  Order: score descending, item
    ascending.  With ``distinct`` each item appears once, at its best score;
    neighbour pruning stays exact for that list too, because every item cut
    from a rated item's neighbours is preceded by ``n`` distinct items.
    """
    rated = (activity_filter(train, "user", min_rated)
             .groupBy("user", "item").agg(F.count(F.lit(1)).alias("_m")))
    neighbours = top_n_per_group(sims, ["src"], [F.col("sim").desc(), F.col("dst").asc()], n, pos="_rank")
    parts = rated.groupBy("item").agg(F.ceil(F.count(F.lit(1)) / RATERS_PER_TASK).cast("int").alias("_parts"))
    dealt = rated.join(parts, "item").withColumn("_part", F.pmod(F.xxhash64("user"), F.col("_parts")).cast("int"))
    tasks = math.ceil(max(1, rated.count()) / RATERS_PER_TASK)
    near = (neighbours.withColumnRenamed("src", "item").join(parts, "item")
                      .select("item", "dst", "sim", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")))
    cands = (dealt.repartition(tasks, "item", "_part").join(near.repartition(tasks, "item", "_part"), ["item", "_part"])
                  .select("user", F.col("dst").alias("item"), F.col("sim").alias("score"),
                          F.explode(F.sequence(F.lit(1), F.least(F.col("_m"), F.lit(n)).cast("int"))).alias("_copy")))
    if distinct:
        cands = cands.groupBy("user", "item").agg(F.max("score").alias("score"))
    ranked = top_n_per_group(cands, ["user"], [F.col("score").desc(), F.col("item").asc()], n)
    return ranked.select("user", F.col("pos").cast("int").alias("pos"), "item", "score")


def user_candidates(train: DataFrame, sims: DataFrame, min_rated: int = 1, n: int = 50) -> DataFrame:
    """Per user, the top ``n`` items of similar users, scored by user similarity.

    Repeats and already-rated items stay.  Order: score descending, neighbour
    ascending, item ascending.
    """
    rows = activity_filter(train, "user", min_rated).select("user", "item")
    neighbours = top_n_per_group(sims, ["src"], [F.col("sim").desc(), F.col("dst").asc()], n, pos="_rank")
    first_items = top_n_per_group(rows, ["user"], [F.col("item").asc()], n, pos="_irank")
    cands = (neighbours.join(first_items, neighbours["dst"] == first_items["user"])
                       .select(F.col("src").alias("user"), F.col("dst").alias("_via"), "item",
                               F.col("sim").alias("score")))
    ranked = top_n_per_group(cands, ["user"], [F.col("score").desc(), F.col("_via").asc(), F.col("item").asc()], n)
    return ranked.select("user", F.col("pos").cast("int").alias("pos"), "item", "score")


def serve(lists: DataFrame, train: DataFrame, k: int = 10, users: DataFrame | None = None,
          strict: bool = False) -> DataFrame:
    """Each user's first ``k`` list entries after removing one occurrence per rated row.

    Users are those with a list and training rows (or the given ``users``).
    A rated item can still be served if it occurs more often than it was
    rated; with ``strict`` every entry of a rated item is removed.
    """
    raters = train.select("user").distinct()
    chosen = lists.join(raters, "user", "left_semi")
    if users is not None:
        chosen = chosen.join(users.select("user").distinct(), "user", "left_semi")
    if strict:
        kept = chosen.join(train.select("user", "item").distinct(), ["user", "item"], "left_anti")
    else:
        kept = remove_one_per_match(chosen, train.select("user", "item"), ["user"], "item", "pos")
    served = top_n_per_group(kept.withColumnRenamed("pos", "_list_pos"), ["user"], [F.col("_list_pos").asc()], k)
    return served.select("user", F.col("pos").cast("int").alias("pos"), "item")


def decode(served: DataFrame, user_dict: DataFrame, meal_dict: DataFrame, names: DataFrame) -> DataFrame:
    """Codes back to ids, with the meal name (null when the menu lacks the meal)."""
    return (served.join(user_dict.withColumnRenamed("code", "user"), "user")
                  .join(meal_dict.withColumnRenamed("code", "item"), "item")
                  .join(names.select("meal_id", "meal_name"), "meal_id", "left"))


# --- evaluation -------------------------------------------------------------------------

def _first_hits(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per (user, test item) found in the list, its first position."""
    return (lists.join(pairs, ["user", "item"])
                 .groupBy("user", "item").agg(F.min("pos").alias("_first")))


def _hits_per_user(lists: DataFrame, pairs: DataFrame, ks: Sequence[int]) -> DataFrame:
    return (_first_hits(lists, pairs).groupBy("user")
            .agg(*[F.count_if(F.col("_first") <= k).alias(f"_h{k}") for k in ks]))


def _rows_per_k(stats: DataFrame, ks: Sequence[int], fields) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(k).cast("int").alias("k"), *fields(k)) for k in ks])
    return stats.select(F.inline(rows))


def macro_at_k(lists: DataFrame, test: DataFrame, ks: Sequence[int] = DEFAULT_KS, min_rated: int = 1) -> DataFrame:
    """Macro-averaged recall and precision (percent) of ranked lists at each cut-off.

    Per user: hits are distinct test items among the first ``k`` entries;
    recall divides by the user's test items and precision by the cut list's
    length (repeats counted).  Users need test pairs and a list.
    """
    pairs = activity_filter(test.select("user", "item").distinct(), "user", min_rated)
    n_test = pairs.groupBy("user").agg(F.count(F.lit(1)).alias("_t"))
    lengths = lists.groupBy("user").agg(F.max("pos").alias("_len"))
    per_user = (n_test.join(lengths, "user")
                      .join(_hits_per_user(lists, pairs, ks), "user", "left")
                      .fillna(0, [f"_h{k}" for k in ks]))
    stats = per_user.agg(
        F.count(F.lit(1)).alias("_users"),
        *[F.sum(f"_h{k}").alias(f"_hits{k}") for k in ks],
        *[F.avg(F.col(f"_h{k}") / F.col("_t")).alias(f"_rec{k}") for k in ks],
        *[F.avg(F.col(f"_h{k}") / F.least(F.lit(k), F.col("_len"))).alias(f"_pre{k}") for k in ks])
    return _rows_per_k(stats, ks, lambda k: [
        F.col("_users").alias("users"),
        F.coalesce(F.col(f"_hits{k}"), F.lit(0)).cast("bigint").alias("hits"),
        (F.col(f"_rec{k}") * 100).alias("recall"),
        (F.col(f"_pre{k}") * 100).alias("precision")])


def micro_at_k(lists: DataFrame, train: DataFrame, test: DataFrame, ks: Sequence[int] = DEFAULT_KS,
               min_rated: int = 1) -> DataFrame:
    """Micro-averaged recall, precision and F1 (percent) of ranked lists at each cut-off.

    Evaluated users have test rows and training rows; a user without a list
    has no hits.  Recall divides all hits by all test pairs of those users,
    precision by users times ``k``; F1 is null when both are 0.
    """
    return micro_with_counts(lists, train, test, ks, min_rated).drop("users", "hits")


def micro_with_counts(lists: DataFrame, train: DataFrame, test: DataFrame, ks: Sequence[int] = DEFAULT_KS,
                      min_rated: int = 1) -> DataFrame:
    """The result of :func:`micro_at_k` with the evaluated ``users`` and their ``hits``."""
    active = activity_filter(test.select("user", "item"), "user", min_rated)
    pairs = active.distinct().join(train.select("user").distinct(), "user", "left_semi")
    per_user = (pairs.groupBy("user").agg(F.count(F.lit(1)).alias("_t"))
                     .join(_hits_per_user(lists, pairs, ks), "user", "left")
                     .fillna(0, [f"_h{k}" for k in ks]))
    stats = per_user.agg(F.count(F.lit(1)).alias("_users"), F.sum("_t").alias("_pairs"),
                         *[F.sum(f"_h{k}").alias(f"_hits{k}") for k in ks])

    def fields(k):
        recall = F.try_divide(F.col(f"_hits{k}") * 100.0, F.col("_pairs"))
        precision = F.try_divide(F.col(f"_hits{k}") * 100.0, F.col("_users") * k)
        f1 = F.when(recall + precision > 0, 2 * precision * recall / (precision + recall))
        return [F.col("_users").alias("users"), F.coalesce(f"_hits{k}", F.lit(0)).cast("bigint").alias("hits"),
                recall.cast("double").alias("recall"), precision.cast("double").alias("precision"),
                f1.cast("double").alias("f1")]
    return _rows_per_k(stats, ks, fields)


def item_mean_error(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Error of predicting each validation rating by its item's mean training rating."""
    means = train.groupBy("item").agg(F.avg("rating").alias("_pred"))
    scored = validation.join(means, "item")
    return scored.agg(F.count(F.lit(1)).alias("pairs"),
                      F.avg((F.col("rating") - F.col("_pred")) ** 2).alias("mse")) \
                 .withColumn("rmse", F.sqrt("mse"))


# --- persisted pipeline -----------------------------------------------------------------

class RecommenderPipeline(ReviewPipeline):
    """Review stages plus similarities and stored candidate lists."""

    def _persist(self, name: str, build, schema) -> DataFrame:
        if name not in self._cache:
            path = self._locate(name, lambda p: build().write.mode("overwrite").parquet(f"{p}/parquet"))
            self._cache[name] = self.spark.read.schema(schema).parquet(f"{path}/parquet")
        return self._cache[name]

    def train(self) -> DataFrame:
        return self.part("train")

    def item_similarity(self) -> DataFrame:
        return self._persist("item_similarity", lambda: item_similarity(self.train()), SIM_SCHEMA)

    def user_similarity(self, min_rated: int = 1) -> DataFrame:
        """Not stored: there are nearly as many pairs as the square of the users."""
        return user_similarity(self.train(), min_rated)

    def item_lists(self, min_rated: int = 1, n: int = 50) -> DataFrame:
        """Item-based lists, stored as Parquet ``(user, pos, item, score)`` for serving and evaluation."""
        return self._persist(f"item_based_lists_min{min_rated}_top{n}",
                             lambda: item_candidates(self.train(), item_similarity(self.train(), n), min_rated, n), LIST_SCHEMA)

    def item_lists_distinct(self, min_rated: int = 1, n: int = 50) -> DataFrame:
        """Item-based lists with each item once, at its best score."""
        return self._persist(f"item_based_lists_distinct_min{min_rated}_top{n}",
                             lambda: item_candidates(self.train(), item_similarity(self.train(), n), min_rated, n, distinct=True),
                             LIST_SCHEMA)

    def user_lists(self, min_rated: int = 1, n: int = 50) -> DataFrame:
        return self._persist(f"user_based_lists_min{min_rated}_top{n}",
                             lambda: user_candidates(self.train(), user_similarity(self.train(), min_rated, n, by_rows=True), min_rated, n),
                             LIST_SCHEMA)


def _pipeline(spark: SparkSession, tables_dir: str, job: str, fresh: Sequence[str] = ()) -> RecommenderPipeline:
    return RecommenderPipeline(spark, tables_dir, run_dir(spark, job), fresh)


def item_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every pair of meals co-rated in training, both directions."""
    return _pipeline(spark, tables_dir, "item_similarity", ["item_similarity"]).item_similarity()


def user_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every pair of users with a common meal in training, both directions."""
    return _pipeline(spark, tables_dir, "user_similarity").user_similarity()


def item_based_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-based lists, stored for serving and evaluation."""
    return _pipeline(spark, tables_dir, "item_based_lists", ["item_based_lists_min1_top50"]).item_lists()


def user_based_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based lists, stored for evaluation."""
    return _pipeline(spark, tables_dir, "user_based_lists", ["user_based_lists_min1_top50"]).user_lists()


def _write_evaluation(result: DataFrame, path: str) -> DataFrame:
    write_lines(result, path, files=1)
    return result


def item_based_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro evaluation of item-based lists, also written as text lines."""
    pipe = _pipeline(spark, tables_dir, "item_based_evaluate")
    result = macro_at_k(pipe.item_lists(), pipe.part("test")).cache()
    return _write_evaluation(result, f"{pipe.root}/evaluation")


def user_based_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro recall and precision of the user-based lists, also written as text lines."""
    pipe = _pipeline(spark, tables_dir, "user_based_evaluate")
    result = macro_at_k(pipe.user_lists(), pipe.part("test")).cache()
    return _write_evaluation(result, f"{pipe.root}/evaluation")


def item_based_evaluate_micro_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro recall, precision and F1 of the item-based lists at cut-offs 10 to 50."""
    pipe = _pipeline(spark, tables_dir, "item_based_evaluate_micro")
    return micro_at_k(pipe.item_lists(), pipe.train(), pipe.part("test"))


def item_mean_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicting validation ratings by each meal's mean training rating."""
    pipe = _pipeline(spark, tables_dir, "item_mean_rmse")
    return item_mean_error(pipe.train(), pipe.part("validation"))


def item_based_lists_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-based lists keeping each item once at its best score (top 50 per user), stored."""
    fresh = ["item_based_lists_distinct_min1_top50"]
    return _pipeline(spark, tables_dir, "item_based_lists_distinct", fresh).item_lists_distinct()


def serve_item_based_strict_job(spark: SparkSession, tables_dir: str, names: DataFrame | None = None,
                                k: int = 10) -> DataFrame:
    """Serve stored item-based lists with every already-rated meal removed, decoded with names."""
    return serve_item_based_job(spark, tables_dir, names, k, strict=True)


def serve_item_based_job(spark: SparkSession, tables_dir: str, names: DataFrame | None = None,
                         k: int = 10, users: Sequence[str] | None = None, strict: bool = False) -> DataFrame:
    """Serve stored item-based lists minus rated meals, decoded to meal ids and names.

    ``names`` is the operational meal table (``meal_id``, ``meal_name``),
    read for example with :func:`tessera.sources.jdbc.read_jdbc`; without it
    the menu table in ``tables_dir`` is used.  ``users`` restricts serving to
    the given user ids.
    """
    pipe = _pipeline(spark, tables_dir, "serve_item_based")
    pipe.item_lists()
    stored = spark.read.schema(LIST_SCHEMA).parquet(f"{pipe.stage_path('item_based_lists_min1_top50')}/parquet")
    chosen = None
    if users:
        chosen = pipe.users().where(F.col("user_id").isin(list(users))).select(F.col("code").alias("user"))
    served = serve(stored, pipe.train(), k, chosen, strict)
    names = names if names is not None else read_menu(spark, tables_dir)
    return decode(served, pipe.users(), pipe.meals(), names).select("user_id", "pos", "meal_id", "meal_name")


# --- the same results in DuckDB SQL ------------------------------------------------------

_SPLIT_CTE = f"WITH s AS ({TIME_SPLIT_SQL}), tr AS (SELECT \"user\", item, rating FROM s WHERE part = 'train')"

ITEM_SIMILARITY_SQL = _SPLIT_CTE + """,
m AS (SELECT item, avg(rating) AS mean FROM tr GROUP BY item),
p AS (SELECT a.item AS src, b.item AS dst, sum(least(a.rating, b.rating)) AS num
      FROM tr a JOIN tr b ON a."user" = b."user" AND a.item <> b.item GROUP BY 1, 2)
SELECT p.src, p.dst, p.num / (ma.mean + mb.mean) AS sim FROM p JOIN m ma ON p.src = ma.item JOIN m mb ON p.dst = mb.item
"""

USER_SIMILARITY_SQL = _SPLIT_CTE + """,
m AS (SELECT "user", avg(rating) AS mean FROM tr GROUP BY 1),
p AS (SELECT a."user" AS src, b."user" AS dst, sum(least(a.rating, b.rating)) AS num
      FROM tr a JOIN tr b ON a.item = b.item AND a."user" <> b."user" GROUP BY 1, 2)
SELECT p.src, p.dst, p.num / (ma.mean + mb.mean) AS sim FROM p JOIN m ma ON p.src = ma."user" JOIN m mb ON p.dst = mb."user"
"""

ITEM_BASED_LISTS_SQL = f"""
WITH sim AS ({ITEM_SIMILARITY_SQL}), {_SPLIT_CTE[5:]},
c AS (SELECT tr."user", sim.dst AS item, sim.sim AS score FROM tr JOIN sim ON tr.item = sim.src),
r AS (SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS INTEGER) AS pos,
             item, score FROM c)
SELECT * FROM r WHERE pos <= 50
"""

USER_BASED_LISTS_SQL = f"""
WITH sim AS ({USER_SIMILARITY_SQL}), {_SPLIT_CTE[5:]},
c AS (SELECT sim.src AS "user", sim.dst AS via, tr.item, sim.sim AS score FROM sim JOIN tr ON tr."user" = sim.dst),
r AS (SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY score DESC, via, item) AS INTEGER) AS pos,
             item, score FROM c)
SELECT "user", pos, item, score FROM r WHERE pos <= 50
"""


def _macro_sql(lists_sql: str) -> str:
    return f"""
WITH l AS ({lists_sql}), {_SPLIT_CTE[5:]},
te AS (SELECT DISTINCT "user", item FROM s WHERE part = 'test'),
nt AS (SELECT "user", count(*) AS t FROM te GROUP BY 1),
ln AS (SELECT "user", max(pos) AS len FROM l GROUP BY 1),
f AS (SELECT l."user", l.item, min(l.pos) AS first FROM l JOIN te ON l."user" = te."user" AND l.item = te.item GROUP BY 1, 2),
ks AS (SELECT unnest([10, 20, 30, 40, 50]) AS k),
pu AS (SELECT ks.k, nt."user", nt.t, ln.len,
              (SELECT count(*) FROM f WHERE f."user" = nt."user" AND f.first <= ks.k) AS h
       FROM ks, nt JOIN ln ON nt."user" = ln."user")
SELECT CAST(k AS INTEGER) AS k, count(*) AS users, CAST(sum(h) AS BIGINT) AS hits,
       100 * avg(h / t) AS recall, 100 * avg(h / least(k, len)) AS precision
FROM pu GROUP BY k
"""


ITEM_BASED_EVALUATE_SQL = _macro_sql(ITEM_BASED_LISTS_SQL)
USER_BASED_EVALUATE_SQL = _macro_sql(USER_BASED_LISTS_SQL)

ITEM_BASED_EVALUATE_MICRO_SQL = f"""
WITH l AS ({ITEM_BASED_LISTS_SQL}), {_SPLIT_CTE[5:]},
te AS (SELECT DISTINCT "user", item FROM s WHERE part = 'test' AND "user" IN (SELECT "user" FROM tr)),
f AS (SELECT l."user", l.item, min(l.pos) AS first FROM l JOIN te ON l."user" = te."user" AND l.item = te.item GROUP BY 1, 2),
ks AS (SELECT unnest([10, 20, 30, 40, 50]) AS k),
agg AS (SELECT k, (SELECT count(*) FROM f WHERE f.first <= k) AS hits,
               (SELECT count(*) FROM te) AS pairs, (SELECT count(DISTINCT "user") FROM te) AS users FROM ks),
m AS (SELECT k, 100.0 * hits / pairs AS recall, 100.0 * hits / (users * k) AS precision FROM agg)
SELECT CAST(k AS INTEGER) AS k, recall, precision,
       CASE WHEN recall + precision > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

ITEM_MEAN_RMSE_SQL = _SPLIT_CTE + """,
va AS (SELECT "user", item, rating FROM s WHERE part = 'validation'),
m AS (SELECT item, avg(rating) AS pred FROM tr GROUP BY item),
e AS (SELECT count(*) AS pairs, avg((va.rating - m.pred) * (va.rating - m.pred)) AS mse FROM va JOIN m ON va.item = m.item)
SELECT pairs, mse, sqrt(mse) AS rmse FROM e
"""

SERVE_ITEM_BASED_SQL = f"""
WITH l AS ({ITEM_BASED_LISTS_SQL}), {_SPLIT_CTE[5:]},
rc AS (SELECT "user", item, count(*) AS c FROM tr GROUP BY 1, 2),
o AS (SELECT l.*, row_number() OVER (PARTITION BY l."user", l.item ORDER BY l.pos) AS occ FROM l
      WHERE l."user" IN (SELECT "user" FROM tr)),
k AS (SELECT o."user", o.item, o.pos FROM o LEFT JOIN rc ON o."user" = rc."user" AND o.item = rc.item
      WHERE o.occ > coalesce(rc.c, 0)),
r AS (SELECT "user", item, CAST(row_number() OVER (PARTITION BY "user" ORDER BY pos) AS INTEGER) AS pos FROM k),
clean AS (SELECT user_id, meal_id FROM (
    SELECT *, max(review_time) OVER (PARTITION BY user_id, meal_id) AS latest FROM meal_reviews
    WHERE review_time IS NOT NULL) WHERE review_time = latest),
ud AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT user_id FROM clean)),
md AS (SELECT meal_id, CAST(row_number() OVER (ORDER BY meal_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT meal_id FROM clean))
SELECT ud.user_id, r.pos, md.meal_id, mm.meal_name
FROM r JOIN ud ON r."user" = ud.code JOIN md ON r.item = md.code LEFT JOIN meal_menu mm ON mm.meal_id = md.meal_id
WHERE r.pos <= 10
"""

ITEM_BASED_LISTS_DISTINCT_SQL = f"""
WITH sim AS ({ITEM_SIMILARITY_SQL}), {_SPLIT_CTE[5:]},
c AS (SELECT tr."user", sim.dst AS item, max(sim.sim) AS score FROM tr JOIN sim ON tr.item = sim.src GROUP BY 1, 2),
r AS (SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS INTEGER) AS pos,
             item, score FROM c)
SELECT * FROM r WHERE pos <= 50
"""

SERVE_ITEM_BASED_STRICT_SQL = f"""
WITH l AS ({ITEM_BASED_LISTS_SQL}), {_SPLIT_CTE[5:]},
k AS (SELECT l."user", l.item, l.pos FROM l WHERE l."user" IN (SELECT "user" FROM tr)
      AND NOT EXISTS (SELECT 1 FROM tr WHERE tr."user" = l."user" AND tr.item = l.item)),
r AS (SELECT "user", item, CAST(row_number() OVER (PARTITION BY "user" ORDER BY pos) AS INTEGER) AS pos FROM k),
clean AS (SELECT user_id, meal_id FROM (
    SELECT *, max(review_time) OVER (PARTITION BY user_id, meal_id) AS latest FROM meal_reviews
    WHERE review_time IS NOT NULL) WHERE review_time = latest),
ud AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT user_id FROM clean)),
md AS (SELECT meal_id, CAST(row_number() OVER (ORDER BY meal_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT meal_id FROM clean))
SELECT ud.user_id, r.pos, md.meal_id, mm.meal_name
FROM r JOIN ud ON r."user" = ud.code JOIN md ON r.item = md.code LEFT JOIN meal_menu mm ON mm.meal_id = md.meal_id
WHERE r.pos <= 10
"""
