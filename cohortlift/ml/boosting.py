"""Boosted trees whose fitting time grows with a row's features, not with its 0/1 slots.

The trees, their splits and their loss are those of MLlib's ``GBTClassifier``, and so is the fitted
model.  MLlib adds every row to the statistics of every slot, although a category sets only one of
its slots.  Here a row is held as the bins of its numbers and the list of the slots that it sets, and of
two sibling nodes only the smaller one is counted: the other is what remains of their parent.

Each level of a tree is one pass over the cached rows, which returns sums per node and bin.
"""

from __future__ import annotations

import json
import math
import pickle
import time
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.session import new_work_path

#: Rows of a block, about.
BLOCK_ROWS = 50_000
#: Blocks are stored anew after so many trees; until then, each pass adds the trees since.  Storing costs more than a pass.
KEPT_EVERY = 2
#: Up to so many partitions send their sums straight to the driver.
FEW_PARTITIONS = 32
#: Smaller gains, as a share of the node's own sum, are rounding errors.
LEAST_GAIN = 1e-10


class Block(NamedTuple):
    """Some training rows, column by column."""

    bins: np.ndarray    # for each number of a row, its bin
    ones: np.ndarray    # the indicators that a row sets, filled up with their number
    label: np.ndarray   # -1 or 1
    weight: np.ndarray
    score: np.ndarray   # sum of the trees so far
    target: np.ndarray  # what the next tree has to predict


class Layout(NamedTuple):
    """Which slots of the feature vector are numbers, with their thresholds, and which indicators."""

    numbers: list[int]
    thresholds: list[np.ndarray]
    indicators: list[int]

    @property
    def starts(self) -> np.ndarray:
        """Where the bins of each number begin, one number after the other, and where the last ones end."""
        return np.cumsum([0, *(len(x) + 1 for x in self.thresholds)])


class Node(NamedTuple):
    """A node of a tree.  The children of node i are 2i + 1 and 2i + 2; ``column`` is -1 in a leaf."""

    count: int
    weight: float
    total: float         # weighted sum of the targets
    gain: float = -1.0
    column: int = -1     # numbers first, then indicators
    cut: int = 0         # the last bin that goes left; of an indicator, the value that goes left


Tree = dict[int, Node]
#: MLlib's table of saved nodes.
NODES = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long, "
         "gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, "
         "numCategories int>>")


def thresholds(values: np.ndarray, weights: np.ndarray, n_splits: int) -> np.ndarray:
    """Midpoints between neighbouring values: all of them, or about ``n_splits`` that part the weight evenly."""
    found, place = np.unique(values, return_inverse=True)
    middle = (found[:-1] + found[1:]) / 2
    if len(middle) <= n_splits:
        return middle
    sums = np.bincount(place, weights).cumsum()
    step = sums[-1] / (n_splits + 1)
    kept, target = [], step
    for i, (before, after) in enumerate(zip(sums[:-1].tolist(), sums[1:].tolist(), strict=True)):
        if abs(before - target) < abs(after - target):
            kept.append(i)
            target += step
    return middle[kept]


def places(block: Block, tree: Tree) -> np.ndarray:
    """The node that each row has come to."""
    at = np.zeros(len(block.label), np.min_scalar_type(2 * max(tree) + 2))
    for i in sorted(tree):
        node = tree[i]
        if node.column < 0:
            continue
        if node.column < len(block.bins):
            right = block.bins[node.column] > node.cut
        else:
            right = (block.ones == node.column - len(block.bins)).any(axis=0) != bool(node.cut)
        here = at == i
        at += here * at.dtype.type(i + 1)
        at += here & right
    return at


def advanced(block: Block, trees: list[tuple[Tree, float]]) -> Block:
    """The block after these trees and their weights: new scores, and the loss's slope as the next target."""
    score = block.score
    for tree, share in trees:
        values = np.zeros(max(tree) + 1)
        for i, node in tree.items():
            values[i] = node.total / node.weight
        score = score + share * values[places(block, tree)]
    return block._replace(score=score, target=4 * block.label / (1 + np.exp(2 * block.label * score)))


def sums(block: Block, tree: Tree, nodes: list[int], layout: Layout) -> np.ndarray:
    """Rows, weight and weighted target of each of the ``nodes``: for each bin of each number, for each
    indicator where it is set, and in all."""
    starts, n_ones, n = layout.starts.tolist(), len(layout.indicators), len(nodes)
    bins, ones, weight, target = block.bins, block.ones, block.weight, block.target
    if nodes == [0]:
        place = np.zeros(len(weight), np.int64)
    else:
        at = places(block, tree)
        order = np.full(int(at.max(initial=max(nodes))) + 1, n)
        order[nodes] = range(n)
        place = order[at]
        rows = np.flatnonzero(place < n)
        place, weight, target = place[rows], weight[rows], target[rows]
        bins, ones = [x[rows] for x in bins], [x[rows] for x in ones]
    pushed = weight * target
    out = np.zeros((3, n, starts[-1] + n_ones + 1))

    def add(start: int, end: int, key: np.ndarray, width: int) -> None:
        for k, values in enumerate((None, weight, pushed)):
            out[k, :, start:end] += np.bincount(key, values, n * width).reshape(n, width)[:, :end - start]

    for start, end, codes in zip(starts, starts[1:], bins, strict=False):
        add(start, end, place * (end - start) + codes, end - start)
    first = place * (n_ones + 1)
    for codes in ones:
        add(starts[-1], starts[-1] + n_ones, first + codes, n_ones + 1)
    add(out.shape[2] - 1, out.shape[2], place, 1)
    return out


def best_split(found: np.ndarray, layout: Layout, least_rows: float) -> Node:
    """The node with these sums, split where the squared error falls most, or a leaf."""
    starts = layout.starts
    count, weight, total = found[:, -1]
    part = found[:, :-1].copy()
    for start, end in zip(starts, starts[1:], strict=False):
        part[:, start:end] = found[:, start:end].cumsum(axis=1)
    rest = found[:, -1:] - part
    allowed = (part[0] >= max(least_rows, 1)) & (rest[0] >= max(least_rows, 1))
    leaf = Node(int(count), weight, total)
    if not allowed.any():
        return leaf
    gains = np.full(len(allowed), -np.inf)
    gains[allowed] = (part[2, allowed] ** 2 / part[1, allowed] + rest[2, allowed] ** 2 / rest[1, allowed]) - total ** 2 / weight
    # of equal gains, which differ by rounding errors, the first
    best = int((gains >= gains.max() - LEAST_GAIN * abs(gains.max())).argmax())
    if gains[best] <= LEAST_GAIN * total ** 2 / weight:
        return leaf
    if best < starts[-1]:
        column = int(np.searchsorted(starts, best, "right")) - 1
        cut = best - int(starts[column])
    else:
        # the value with the lower mean goes left
        column, cut = best - int(starts[-1]) + len(layout.numbers), int(part[2, best] / part[1, best] < rest[2, best] / rest[1, best])
    return leaf._replace(gain=gains[best] / weight, column=column, cut=cut)


def grown_tree(blocks: RDD, layout: Layout, depth: int, least_rows: int) -> Tree:
    """The regression tree of the blocks' targets, one pass for each level."""
    tree: Tree = {}
    known: dict[int, np.ndarray] = {}
    wanted, hops = [0], 1 + (blocks.getNumPartitions() > FEW_PARTITIONS)
    for _ in range(max(depth, 1)):
        got = blocks.map(lambda block, tree=dict(tree), wanted=wanted: sums(block, tree, wanted, layout)).treeReduce(np.add, hops)
        new = {i: got[:, k] for k, i in enumerate(wanted)}
        for i in wanted:
            if i:
                new[i + 1 if i % 2 else i - 1] = known[(i - 1) // 2] - new[i]
        known, wanted = new, []
        for i, found in sorted(known.items()):
            tree[i] = node = best_split(found, layout, least_rows if depth else math.inf)
            if node.column >= 0:
                left, right = children(found, node, layout)
                tree[2 * i + 1], tree[2 * i + 2] = left, right
                wanted.append(2 * i + 1 if left.count <= right.count else 2 * i + 2)
        if not wanted:
            break
    return tree


def children(found: np.ndarray, node: Node, layout: Layout) -> tuple[Node, Node]:
    """Both parts of a split node, as leaves."""
    starts, n_numbers = layout.starts, len(layout.numbers)
    if node.column < n_numbers:
        start = starts[node.column]
        left = found[:, start:start + node.cut + 1].sum(axis=1)
    else:
        left = found[:, starts[-1] + node.column - n_numbers]
        left = left if node.cut else found[:, -1] - left
    right = found[:, -1] - left
    return Node(int(left[0]), *left[1:]), Node(int(right[0]), *right[1:])


def saved_nodes(tree: Tree, layout: Layout) -> list[tuple]:
    """The nodes as MLlib saves them, numbered from the root down, left before right.  Squared errors aren't kept."""
    found: list[tuple] = []

    def add(i: int) -> int:
        node, at = tree[i], len(found)
        found.append(())
        left = right = -1
        split = (-1, [], -1)
        if node.column >= 0:
            left, right = add(2 * i + 1), add(2 * i + 2)
            k = node.column - len(layout.numbers)
            split = ((layout.numbers[node.column], [float(layout.thresholds[node.column][node.cut])], -1) if k < 0
                     else (layout.indicators[k], [float(node.cut)], 2))
        found[at] = (at, float(node.total / node.weight), math.nan, [float(node.weight), float(node.total), math.nan],
                     node.count, float(node.gain), left, right, split)
        return at

    add(0)
    return found


def slots_of(vectors: pa.StructArray, width: int) -> np.ndarray:
    """The slots of each vector.  Sparse vectors name those that are set, dense ones have them all."""
    values, sparse = vectors.field("values"), vectors.field("type").to_numpy() == 0
    lengths = values.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    slot = np.arange(len(row)) - np.repeat(lengths.cumsum() - lengths, lengths)
    slot[sparse[row]] = vectors.field("indices").flatten().to_numpy()
    slots = np.zeros((len(vectors), width))
    slots[row, slot] = values.flatten().to_numpy()
    return slots


def blocks_of(rows: DataFrame, layout: Layout) -> RDD:
    """The rows (label, weight, features) as blocks, before the first tree, in no more partitions than
    there are cores: a task reads its blocks one by one, and every pass pays for starting its tasks."""

    most_bins = max((len(x) + 1 for x in layout.thresholds), default=0)

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        parts = []
        for batch in batches:
            slots = slots_of(batch["features"], len(layout.numbers) + len(layout.indicators))
            bins = [np.searchsorted(cuts, slots[:, i]) for i, cuts in zip(layout.numbers, layout.thresholds, strict=True)]
            row, slot = np.nonzero(slots[:, layout.indicators])
            place = np.arange(len(row)) - np.searchsorted(row, row)
            ones = np.full((place.max(initial=-1) + 1, batch.num_rows), len(layout.indicators))
            ones[place, row] = slot
            parts.append((np.array(bins).reshape(-1, batch.num_rows).astype(np.min_scalar_type(most_bins)),
                          ones.astype(np.min_scalar_type(len(layout.indicators)))))
        most = max(len(ones) for _, ones in parts)
        ones = [np.pad(x, ((0, most - len(x)), (0, 0)), constant_values=len(layout.indicators)) for _, x in parts]
        label, weight = (np.concatenate([x[c].to_numpy() for x in batches]) for c in ("label", "weight"))
        label = (2 * label - 1).astype(np.int8)
        whole = Block(np.concatenate([x for x, _ in parts], axis=1), np.concatenate(ones, axis=1), label, weight, np.zeros(len(label)), label.astype(float))
        return pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(whole)], pa.binary())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(x.num_rows for x in held) >= BLOCK_ROWS:
                yield block(held)
                held = []
        if held:
            yield block(held)

    packed = rows.select("label", "weight", "features").mapInArrow(blocks, "block binary").rdd.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    return packed.map(lambda row: pickle.loads(row.block))


class BoostedTrees(GBTClassifier):
    """``GBTClassifier`` for vectors of numbers and many 0/1 slots; it fits a ``GBTClassificationModel``.

    Every tree learns from all rows and all slots: ``subsamplingRate`` and ``featureSubsetStrategy`` have no effect.
    """

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        weight = F.col(self.getWeightCol()) if self.isDefined("weightCol") else F.lit(1.0)
        rows = dataset.select(F.col(self.getLabelCol()).cast("double").alias("label"), weight.cast("double").alias("weight"),
                              F.col(self.getFeaturesCol()).alias("features"))
        layout = self._layout(rows)
        dealt = blocks_of(rows, layout).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        every = max(self.getCheckpointInterval(), 1)
        trees: list[tuple[Tree, float]] = []
        kept, before, n_kept = dealt, dealt, 0  # blocks after the first n_kept trees, and the ones that they came from
        try:
            for i in range(self.getMaxIter()):
                new = trees[n_kept:]
                blocks = kept.map(lambda block, new=new: advanced(block, new)) if new else kept
                if len(new) == KEPT_EVERY:
                    # now and then from the first blocks, so that no chain of steps gets long
                    if i // KEPT_EVERY % every == 0:
                        blocks = dealt.map(lambda block, new=trees[:]: advanced(block, new))
                    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    before, kept, n_kept = kept, blocks, i
                trees.append((grown_tree(blocks, layout, self.getMaxDepth(), self.getMinInstancesPerNode()), self.getStepSize() if i else 1.0))
                if before is not dealt and before is not kept:
                    before.unpersist()
        finally:
            for held in (dealt, before, kept):
                held.unpersist()
        return self._model(dataset.sparkSession, trees, layout)

    def _layout(self, rows: DataFrame) -> Layout:
        """Thresholds come from a sample of the rows if they are many, as in MLlib; trees learn from all rows."""
        fits = F.col("label").isin(0.0, 1.0) & (F.col("weight") > 0)
        n, n_fit = rows.agg(F.count(F.lit(1)), F.count(F.when(fits, 1))).first()
        if not n or n_fit < n:
            raise ValueError(f"{n - n_fit} of {n} rows have a label other than 0 and 1 or no weight" if n else "no rows to learn from")
        attributes = rows.schema["features"].metadata["ml_attr"]
        indicators = sorted(x["idx"] for x in attributes["attrs"].get("binary", []))
        numbers = sorted(set(range(attributes["num_attrs"])) - set(indicators))
        if not numbers:
            return Layout([], [], indicators)
        share = max(self.getMaxBins() ** 2, 10_000) / n
        some = rows.sample(share, self.getSeed()) if share < 1 else rows
        sliced = VectorSlicer(inputCol="features", outputCol="numbers", indices=numbers).transform(some)
        table = sliced.select("weight", vector_to_array("numbers").alias("numbers")).toArrow().combine_chunks()
        weights = table["weight"].to_numpy()
        values = table["numbers"].combine_chunks().flatten().to_numpy().reshape(-1, len(numbers))
        return Layout(numbers, [thresholds(x, weights, min(self.getMaxBins(), n) - 1) for x in values.T], indicators)

    def _model(self, spark: SparkSession, trees: list[tuple[Tree, float]], layout: Layout) -> GBTClassificationModel:
        """The trees as MLlib's own model, by way of the files in which MLlib keeps one."""
        path = new_work_path(spark, "boosted_trees")
        slots = len(layout.numbers) + len(layout.indicators)

        def about(kind: str, uid: str, values: dict, **more: int) -> str:
            return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                               "uid": uid, "paramMap": values, "defaultParamMap": {}, **more})

        settings = {param.name: value for param, value in self.extractParamMap().items()}
        shared = {k: settings[k] for k in ("maxDepth", "maxBins", "minInstancesPerNode", "seed")}
        whole = about("classification.GBTClassificationModel", self.uid, settings, numFeatures=slots, numTrees=len(trees))
        spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
        each = [(i, about("regression.DecisionTreeRegressionModel", f"{self.uid}_{i}", shared), share) for i, (_, share) in enumerate(trees)]
        spark.createDataFrame(each, "treeID int, metadata string, weights double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        nodes = [(i, node) for i, (tree, _) in enumerate(trees) for node in saved_nodes(tree, layout)]
        spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{path}/data")
        return GBTClassificationModel.read().session(spark).load(path)
