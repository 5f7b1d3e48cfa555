"""Near duplicates: an LSH forest over MinHash signatures proposes, exact Jaccard similarity decides.

Texts are compared by their sets of runs of five words. Texts with equal sets are settled first and go on as
one. Each tree of the forest is a prefix trie of signatures made with its own hash functions. A signature's
values are packed into one integer, so that the trie in order is the sorted column of integers, and similar
texts stand near each other in some tree.

Matches start at full depth. Prefixes are then shortened a level at a time, each time in the tree where that
adds the fewest pairs for the recall it brings, until a pair at the similarity limit is found with the target
recall. Texts are dealt into blocks of bounded size by the largest trie node they are in. Only blocks that have
a node in common are compared, exactly, and only counts and the links that hold a class together leave a task.

Words are lower-cased runs of ASCII letters and digits and of non-ASCII characters. A text of fewer than five
words is one run of all its words. A null text, or one without words, is like no other. Repeated rows are
copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scentlab.llm.texts import WORD_TABLE, add_columns, read_table, text_buffer, word_bounds
from scentlab.operators.components import connected_components
from scentlab.session import materialize

RUN_WORDS = 5
SIMILARITY = 0.8
# So many trees reach the target recall with prefixes of about seven values. Fewer would need shorter prefixes, which
# also match texts that share little. A value takes eight bits, a whole signature 64.
TREES, DEPTH, VALUE_BITS = 30, 8, 8
RECALL = 0.999
# Word runs of the texts that one block holds, about; two blocks are compared at a time.
BLOCK_RUNS = 400_000
# A filter of 2**18 words, 4 MB, tells the texts to compare from the others.
FILTER_BITS = 18

_TABLE = np.frombuffer(WORD_TABLE, np.uint8)
_IS_WORD = _TABLE != ord(" ")


def reached_recall(similarity: float, depths: list[int]) -> float:
    """The chance that a pair of the given similarity shares a prefix in some tree, matched at these depths."""
    return 1 - math.prod(1 - similarity**depth for depth in depths)


def shortest_depth(similarity: float, trees: int, depth: int, recall: float) -> int:
    """A level above the longest prefix that, matched in all trees alike, reaches the recall."""
    while depth > 1 and reached_recall(similarity, [depth] * trees) < recall:
        depth -= 1
    return max(depth - 1, 1)


def shortened(pairs: dict[tuple[int, int], int], similarity: float, trees: int, depth: int, shortest: int, recall: float) -> list[int]:
    """The depth at which each tree is matched, given the number of ``pairs`` that share a prefix, by tree and depth."""
    depths = [depth] * trees

    def price(tree: int) -> float:
        now = depths[tree]
        added = pairs.get((tree, now - 1), 0) - pairs.get((tree, now), 0)
        return (added + 1) / math.log((1 - similarity**now) / (1 - similarity ** (now - 1) + 1e-12))

    while reached_recall(similarity, depths) < recall:
        open_trees = [tree for tree in range(trees) if depths[tree] > shortest]
        if not open_trees:
            break
        depths[min(open_trees, key=price)] -= 1
    return depths


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return _mixed(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) | np.uint64(1)


def word_runs(texts: pa.Array) -> list[np.ndarray]:
    """For every text the sorted 64-bit hashes of its distinct word runs."""
    data, offsets = text_buffer(texts)
    data = _TABLE[data]
    starts, ends, counts = word_bounds(data, offsets, _IS_WORD)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(counts)
    # A word's hash is a polynomial in its bytes.
    lengths = ends - starts
    first_byte = np.cumsum(lengths) - lengths
    powers = np.multiply.accumulate(np.full(int(lengths.max()), 0x100000001B3, np.uint64))
    place = np.arange(int(lengths.sum())) - np.repeat(first_byte, lengths)
    word = _mixed(np.add.reduceat(data[_IS_WORD[data]].astype(np.uint64) * powers[place], first_byte))
    # A run's hash is a weighted sum over its words; words of the next text don't count.
    text_end = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(word))
    run = np.zeros(len(word), np.uint64)
    for j, factor in enumerate(_odd_numbers(RUN_WORDS, 1)):
        run[: len(word) - j] += np.where(at[: len(word) - j] + j < text_end[: len(word) - j], word[j:] * factor, np.uint64(0))
    run = _mixed(run)
    text_start = np.cumsum(counts) - counts
    n_runs = np.where(counts == 0, 0, np.maximum(counts - RUN_WORDS + 1, 1))
    return [np.unique(run[a : a + n]) for a, n in zip(text_start.tolist(), n_runs.tolist())]


SIGNATURE = T.StructType([
    T.StructField("runs_hash", T.LongType()), T.StructField("n_runs", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType())),
])


def signatures(texts: pa.Array, trees: int, depth: int) -> list:
    """For every text a hash of its set of runs, their number, and its ``depth`` MinHash values in each tree, packed."""
    runs = word_runs(texts)
    filled = [n for n, r in enumerate(runs) if len(r)]
    whole = np.zeros(len(runs), np.int64)
    keys = np.zeros((len(filled), trees), np.uint64)
    if filled:
        together = np.concatenate([runs[n] for n in filled])
        begin = np.cumsum([0] + [len(runs[n]) for n in filled[:-1]])
        whole[filled] = _mixed(np.add.reduceat(_mixed(together), begin)).view(np.int64)
        factors = _odd_numbers(trees * depth, 2).reshape(trees, depth)
        for tree in range(trees):
            for level in range(depth):
                least = np.minimum.reduceat((together * factors[tree, level]) >> np.uint64(32), begin)
                keys[:, tree] = keys[:, tree] << np.uint64(VALUE_BITS) | _mixed(least) >> np.uint64(64 - VALUE_BITS)
    by_row = dict(zip(filled, keys.view(np.int64).tolist()))
    empty = np.array([len(r) == 0 for r in runs])
    return [pa.array(whole, mask=empty), [len(r) for r in runs], [by_row.get(n, []) for n in range(len(runs))]]


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether the Jaccard similarity of each left and right set reaches the limit: left x right."""
    sizes = [np.array([len(r) for r in side], np.float32) for side in (left, right)]
    values, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    n_left = int(sizes[0].sum())
    both = (np.bincount(codes[:n_left], minlength=len(values)) > 0) & (np.bincount(codes[n_left:], minlength=len(values)) > 0)
    column = np.cumsum(both) - 1
    shared = np.zeros((len(left), len(right)), np.float32)
    placed = []
    for side, part in zip(sizes, (codes[:n_left], codes[n_left:])):
        row = np.repeat(np.arange(len(side)), side.astype(int))
        keep = both[part]
        order = np.argsort(column[part[keep]], kind="stable")
        placed.append((row[keep][order], column[part[keep]][order]))
    width = 4096
    for start in range(0, int(both.sum()), width):
        tiles = []
        for side, (row, col) in zip(sizes, placed):
            a, b = np.searchsorted(col, [start, start + width])
            tile = np.zeros((len(side), width), np.float32)
            tile[row[a:b], col[a:b] - start] = 1
            tiles.append(tile)
        shared += tiles[0] @ tiles[1].T
    return shared >= similarity * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-3


def compare_blocks(ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], in_left: np.ndarray, one_block: bool, similarity: float):
    """For the texts of one or two blocks: linked documents of each, and the smallest text it hangs together with."""
    if one_block:
        similar = similar_pairs(sets, sets, similarity)
        np.fill_diagonal(similar, False)
        links, left, right = similar @ copies, np.arange(len(ids)), np.arange(len(ids))
    else:
        left, right = np.flatnonzero(in_left), np.flatnonzero(~in_left)
        links = np.zeros(len(ids), np.int64)
        if not len(left) or not len(right):
            return links, ids
        similar = similar_pairs([sets[n] for n in left], [sets[n] for n in right], similarity)
        links[left], links[right] = similar @ copies[right], similar.T @ copies[left]
    root = np.argsort(np.argsort(ids))
    while True:
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(similar, root[right][None, :], len(ids)).min(axis=1, initial=len(ids)))
        root[right] = np.minimum(root[right], np.where(similar, root[left][:, None], len(ids)).min(axis=0, initial=len(ids)))
        if (before == root).all():
            return links, np.sort(ids)[root]


def neighbours(keys: DataFrame, shortest: int) -> DataFrame:
    """The rows (tree, key, runs_hash) that share a prefix of the ``shortest`` depth or longer with another row.

    The tries are sorted over all tasks, so a prefix that very many texts share is split. A row at either end of a
    task's range stays as well, for its neighbour may be in the next one.
    """
    shift = VALUE_BITS * (DEPTH - shortest)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_stays = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
            tree, prefix = rows.column("tree").to_numpy(), rows.column("key").to_numpy() >> shift
            same = (tree[1:] == tree[:-1]) & (prefix[1:] == prefix[:-1])
            stays = np.append(last_stays, same)
            last, last_stays = rows.slice(rows.num_rows - 1), bool(stays[-1])
            stays[:-1] |= same
            yield rows.slice(0, rows.num_rows - 1).filter(pa.array(stays[:-1]))
        if last is not None:
            yield last

    return keys.repartitionByRange("tree", "key", "runs_hash").sortWithinPartitions("tree", "key").mapInArrow(matched, keys.schema)


def forest_nodes(keys: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(runs_hash, node, n) for every text and every prefix that it shares with others, n texts in all."""
    shortest = shortest_depth(similarity, TREES, DEPTH, recall)
    near = materialize(neighbours(keys, shortest), "matched-prefixes")
    prefix = F.call_function("shiftright", "key", (VALUE_BITS * (DEPTH - F.col("depth"))).cast("int"))
    levels = near.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in range(shortest, DEPTH + 1)])))
    sizes = levels.groupBy("tree", "depth", prefix.alias("prefix")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = sizes.groupBy("tree", "depth").agg(F.sum(F.expr("n * (n - 1) / 2")).alias("pairs"))  # a row per tree and depth
    depths = shortened({(r.tree, r.depth): r.pairs for r in pairs.collect()}, similarity, TREES, DEPTH, shortest, recall)
    placed = near.withColumn("depth", F.get(F.array(*[F.lit(d) for d in depths]), F.col("tree")))
    placed = placed.select("runs_hash", F.xxhash64("tree", prefix).alias("node"))
    return placed.join(placed.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "node")


def compare_all(rows: DataFrame, similarity: float) -> DataFrame:
    """(runs_hash, links, root) of rows (low, high, block, runs_hash, copies, runs), each pair of blocks in one task."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy() for n in ("low", "high")], axis=1)
            turns = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(turns, turns[1:]):
                if a == b:
                    continue
                if waiting and tuple(keys[a]) != last:
                    yield pa.Table.from_batches(waiting)
                    waiting = []
                waiting.append(batch.slice(a, b - a))
                last = tuple(keys[a])
        if waiting:
            yield pa.Table.from_batches(waiting)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            ids, copies, block = (group.column(n).to_numpy() for n in ("runs_hash", "copies", "block"))
            low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
            sets = [np.frombuffer(r, np.uint64) for r in group.column("runs").to_pylist()]
            links, root = compare_blocks(ids, copies, sets, block == low, low == high, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(root)], names=["runs_hash", "links", "root"])

    placed = rows.repartition("low", "high").sortWithinPartitions("low", "high")
    return placed.mapInArrow(compare, "runs_hash long, links long, root long")


def likely_in(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``key``, a 64-bit hash, is in ``keys`` (column _key), and a few others; no row is shuffled.

    The keys are kept as bits in 2**FILTER_BITS words at most, so what is broadcast doesn't grow beyond that.
    """
    def word(hashed: Column) -> Column:
        return F.shiftrightunsigned(hashed, 64 - FILTER_BITS)

    def bit(hashed: Column) -> Column:
        return hashed.bitwiseAND(F.lit(63)).cast("int")

    kept = F.col("_key")
    bits = keys.groupBy(word(kept).alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(kept))).alias("_bits"))
    found = rows.join(F.broadcast(bits), word(key) == F.col("_word"))
    return found.filter(F.getbit("_bits", bit(key)) == 1).select(*[rows[c] for c in rows.columns])


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per input row: id, class_id (smallest id of its class), n_links (other rows at least that similar)."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    signed = add_columns(texts, "text", lambda t: signatures(t, TREES, DEPTH), SIGNATURE).drop("text")
    signed = materialize(signed, "signatures")

    # Texts with equal sets of runs go on as one.
    distinct = signed.filter("n_runs > 0").groupBy("runs_hash").agg(
        F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.max("n_runs").alias("n_runs"),
        F.min(F.struct("id", "text_hash")).alias("sample"), F.first("keys").alias("keys"),
    )
    distinct = materialize(distinct, "distinct-texts")
    nodes = materialize(forest_nodes(distinct.select(F.posexplode("keys").alias("tree", "key"), "runs_hash"), similarity, recall), "nodes")

    # A text's home is the largest node that it, or a text it shares a node with, is in. Homes are dealt over as many
    # blocks as their texts' runs fill; the constant bounds the number of texts as well.
    largest = nodes.groupBy("runs_hash").agg(F.max(F.struct("n", "node")).alias("home"))
    of_node = nodes.join(largest, "runs_hash").groupBy("node").agg(F.max("home").alias("home"))
    homes = nodes.select("runs_hash", "node").join(of_node, "node").groupBy("runs_hash").agg(F.max("home")["node"].alias("home"))
    homes = materialize(homes.join(distinct.drop("keys"), "runs_hash"), "homes")
    n_blocks = F.floor(F.sum(F.col("n_runs") + BLOCK_RUNS // 2000) / BLOCK_RUNS) + 1
    block = F.xxhash64("home", F.pmod(F.xxhash64("runs_hash"), "n_blocks")).alias("block")
    members = homes.join(homes.groupBy("home").agg(n_blocks.alias("n_blocks")), "home").select("runs_hash", "copies", "sample", block)
    members = materialize(members, "blocks")

    # Blocks meet where a node has texts in both.
    present = materialize(nodes.join(members, "runs_hash").select("node", "block").distinct(), "blocks-of-nodes")
    met = present.withColumnRenamed("block", "low").join(present.withColumnRenamed("block", "high"), "node").filter("low <= high")
    met = met.select("low", "high").distinct().withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    members = materialize(members.join(met.groupBy("block").agg(F.collect_list(F.struct("low", "high")).alias("met")), "block"), "meetings")

    same_row = texts["id"].eqNullSafe(members["sample.id"]) & (texts["text_hash"] == members["sample.text_hash"])
    wanted = likely_in(texts, F.xxhash64("id", "text_hash"), members.select(F.xxhash64("sample.id", "sample.text_hash").alias("_key")))
    found = wanted.join(members, same_row).select("text", "runs_hash", "copies", "block", "met")
    runs = T.StructType([T.StructField("runs", T.BinaryType())])
    found = add_columns(found, "text", lambda t: [[r.tobytes() for r in word_runs(t)]], runs).drop("text")
    compared = materialize(compare_all(found.select("runs_hash", "copies", "block", "runs", F.inline("met")), similarity), "compared")

    links = compared.groupBy("runs_hash").agg(F.sum("links").alias("links"))
    hanging = compared.filter("runs_hash != root").select("runs_hash", "root").distinct()
    classes = connected_components(hanging, "runs_hash", "root").withColumnRenamed("node", "runs_hash")
    joined = distinct.select("runs_hash", "least_id", "copies").join(classes, "runs_hash", "left").join(links, "runs_hash", "left")
    joined = joined.withColumn("component", F.coalesce("component", "runs_hash"))
    least = joined.groupBy("component").agg(F.min("least_id").alias("class_id"))
    settled = joined.join(least, "component").select("runs_hash", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "runs_hash").join(settled, "runs_hash", "left").select(
        F.col("id").alias(id_column), F.when(F.col("runs_hash").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near duplicates and how many documents it is linked with."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
