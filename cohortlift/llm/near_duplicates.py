"""Near-duplicate documents by a banded MinHash join.

Documents with the same words are one class from the start. Bands of each class's
MinHash signature are shuffled, and classes that share a band are candidates. A band that
many classes share would give a pair for every two of them. Instead, its most central
classes, those that share bands with most others, represent it, and every other class is
compared with these on full n-gram sets. That joins most of what is alike. Where a band still
holds classes of several groups, all of them are compared in tiles, so no link between groups
is missed. Links are counted in tiles of each group too. A tile sends on counts and
one link for each class, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.llm.backoff_lm import LOWER
from cohortlift.llm.hashing import SPACES, Prefix, joined_bytes, mix, word_bounds
from cohortlift.llm.repeats import spread
from cohortlift.llm.storage import checkpointed

MOST_HASHES = 128
#: Classes that are compared at once, with a representative or among themselves.
TILE = 1024
#: Distinct n-grams that a tile's comparison looks at together.
GRAMS_AT_ONCE = 4096
TEXTS_AT_ONCE = 400
BUCKET_BYTES = 8 << 20


def bands_and_rows(threshold: float, recall: float) -> tuple[int, int]:
    """The most selective banding that finds a pair at the threshold with the
    recall and needs no more than MOST_HASHES hashes."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= MOST_HASHES or rows == 1:
            return bands, rows
    raise AssertionError


def ngram_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams of words of all texts, their offsets, and a hash of
    each text's words. A text of fewer than n words has one n-gram with all."""
    data, offsets = joined_bytes(texts)
    data = LOWER[data]
    starts, ends, of_text = word_bounds(data, offsets, SPACES)
    words = Prefix(mix(Prefix.of_bytes(data).span(starts, ends)))
    count = np.diff(of_text)
    grams = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    begin = spread(of_text[:-1], grams)
    stop = begin + np.repeat(np.minimum(count, n), grams)
    whole = mix(words.span(of_text[:-1], of_text[1:]) + count.astype(np.uint64))
    return mix(words.span(begin, stop)), np.concatenate([[0], np.cumsum(grams)]), whole


def components(edges: DataFrame) -> DataFrame:
    """Columns node and root: the least node that links lead to, for all in ``edges``
    (columns a and b). Labels move along links and jump to their own label, so the
    number of passes follows the logarithm of the longest path."""
    both = checkpointed(edges.where("a != b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b").distinct())
    labels = checkpointed(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        moved = labels.join(near, labels["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("further"))
        new = checkpointed(moved.join(jump, "next").select("node", "old", F.least("next", "further").alias("root")))
        labels = new.select("node", "root")
        if not new.where("old != root").limit(1).count():
            return labels


def _linked(sets: np.ndarray, offsets: np.ndarray, edges: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each text is similar to the first one between the same ``edges``. ``sets`` has the
    n-grams of all texts one after another."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((sets, owner))
    owner, grams = owner[order], sets[order]
    new = np.ones(len(grams), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])
    owner, grams = owner[new], grams[new]
    size, begin = np.bincount(owner, minlength=len(offsets) - 1), np.searchsorted(owner, np.arange(len(offsets)))
    shared = np.zeros(len(size), np.int64)
    for a, b in zip(edges, edges[1:], strict=False):
        first, rest = grams[begin[a] : begin[a + 1]], slice(begin[a + 1], begin[b])
        at = np.minimum(np.searchsorted(first, grams[rest]), len(first) - 1)
        shared[a:b] = np.bincount(owner[rest][first[at] == grams[rest]] - a, minlength=b - a)
    head = np.repeat(edges[:-1], np.diff(edges))
    similar = shared >= threshold * (size + size[head] - shared) - 1e-9
    similar[edges[:-1]] = False
    return similar


def _similar_pairs(sets: np.ndarray, offsets: np.ndarray, threshold: float) -> np.ndarray:
    """A matrix that tells which texts are similar. ``sets`` has the n-grams of all texts one after another."""
    count = len(offsets) - 1
    owner = np.repeat(np.arange(count), np.diff(offsets))
    grams, column = np.unique(sets, return_inverse=True)
    cells = np.unique(column * count + owner)
    column, owner = cells // count, cells % count
    size = np.bincount(owner, minlength=count)
    # an n-gram of one text only is in no intersection
    common = np.bincount(column, minlength=len(grams)) > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    shared = np.zeros((count, count), np.float32)
    for start in range(0, int(common.sum()), GRAMS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + GRAMS_AT_ONCE])
        has = np.zeros((count, min(GRAMS_AT_ONCE, int(common.sum()) - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    similar = shared >= threshold * (size[:, None] + size - shared.astype(np.float64)) - 1e-9
    np.fill_diagonal(similar, False)
    return similar


def _least_linked(similar: np.ndarray) -> np.ndarray:
    """For each text the first one that links lead to."""
    label = np.arange(len(similar))
    while True:
        near = np.minimum(label, np.where(similar, label, len(label)).min(axis=1))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def _compared_in_tiles(members: DataFrame, known: DataFrame, mean_grams: float, n: int, threshold: float) -> DataFrame:
    """Compare all ``members`` (columns block and node) of each block. For each tile that a node is in:
    node, the node ``root`` that links lead to there, and ``n``, the node's links. Each pair is counted once."""
    half = max(1, TILE // 2)
    sizes = members.groupBy("block").agg(F.ceil(F.count("*") / half).alias("tiles"))
    own = F.pmod(F.xxhash64("node"), "tiles")
    # every two tiles of a block meet, and each meets itself
    placed = checkpointed(members.join(sizes, "block").withColumn("own", own).select(
        "block", "node", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
        .select("block", "node", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    buckets = max(1, math.ceil(placed.count() * mean_grams * 8 / BUCKET_BYTES))
    texts = (known.dropDuplicates(["row"]).join(placed, F.col("row") == F.col("node"))
             .select(F.pmod(F.xxhash64("block", "i", "j"), F.lit(buckets)).alias("bucket"), "block", "i", "j", "own", "node", "text"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("block", "i", "j", "node")])
        block, i, j, own, node = (table[c].to_numpy() for c in ("block", "i", "j", "own", "node"))
        starts = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])]))
        root, links = node.copy(), np.zeros(len(node), np.int64)
        for a, b in zip(starts, [*starts[1:], len(node)], strict=True):
            grams, offsets, _ = ngram_sets(table["text"].slice(a, b - a), n)
            similar = _similar_pairs(grams, offsets, threshold)
            if i[a] != j[a]:
                similar &= own[a:b, None] != own[a:b]
            root[a:b], links[a:b] = node[a:b][_least_linked(similar)], similar.sum(axis=1)
        return pa.table({"node": node, "root": root, "n": links})

    return checkpointed(texts.groupBy("bucket").applyInArrow(compare, "node long, root long, n long"))


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, representatives: int | None = 3) -> DataFrame:
    """For each document: class_id, n_links and group_id.

    Documents with the same words (A-Z in lower case) are one class, named by its
    least doc_id. Two classes are linked if the Jaccard similarity of their sets of
    n-grams is at least ``threshold``. ``group_id`` is the least doc_id that links lead
    to, and ``n_links`` counts the links of a document's class to all others in its group. ``recall`` is the
    chance that a pair just at the threshold shares a band.

    Each band first compares its classes with its ``representatives``, and then, where they don't
    form one group, all with each other. None compares all pairs that share a band one by one. The
    result is the same; only the work differs.

    Texts without words, null ones included, are one class without links. Rows with a null
    doc_id are judged like others; a class of such rows alone has a null class_id. Rows that
    repeat a doc_id count as one if their texts are equal. An empty table gives an empty one.
    Other columns are ignored.
    """
    return _grouped(docs, n, threshold, recall, representatives).select("doc_id", "class_id", "n_links", "group_id")


def _row_key() -> Column:
    """Tells rows apart whose doc_id is missing or repeated; only equal rows share it."""
    return F.xxhash64("doc_id", "text")


def _first(doc_id: str, row: str) -> Column:
    """The row with the least doc_id, a missing one last."""
    return F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), F.col(row).alias("row"))).alias("first")


def _candidates(first: DataFrame, representatives: int | None) -> tuple[DataFrame, DataFrame]:
    """Pairs of classes to compare: each with those that represent a band that it has; and the bands
    (key, row, count) that several classes share. ``first`` has row and bands of each class."""
    keys = checkpointed(first.select("row", F.explode("bands").alias("key")))
    shared = checkpointed(keys.join(keys.groupBy("key").count().where("count > 1"), "key"))
    if representatives is None:
        heads = shared.select("key", F.col("row").alias("head"))
    else:
        reach = shared.groupBy("row").agg(F.sum("count").alias("reach"))
        order = Window.partitionBy("key").orderBy(F.col("reach").desc(), "row")
        ranked = shared.join(reach, "row").withColumn("place", F.row_number().over(order))
        heads = ranked.where(F.col("place") <= representatives).select("key", F.col("row").alias("head"))
    pairs = shared.join(heads, "key").where("row != head").select("row", "head").distinct()
    # of two that represent each other's bands, one is enough
    both = pairs.select(F.col("head").alias("row"), F.col("row").alias("head")).where("row > head")
    return checkpointed(pairs.join(both, ["row", "head"], "left_anti")), shared


def _in_mixed_bands(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """The members (block, node) of all bands whose classes are not in one group yet."""
    placed = shared.join(labels, F.col("row") == F.col("node"), "left").select("key", "row", F.coalesce("root", "row").alias("root"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return placed.join(mixed.select("key"), "key").select(F.col("key").alias("block"), F.col("row").alias("node"))


def _grouped(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, representatives: int | None = 3,
             count_links: bool = True) -> DataFrame:
    """``near_duplicates`` for all rows, with each row's key, its number of n-grams
    and the key of the first row of its group; n_links only if they are to be counted."""
    bands, rows = bands_and_rows(threshold, recall)
    factors = np.random.default_rng(5).integers(1, 1 << 62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                grams, offsets, whole = ngram_sets(part["text"], n)
                filled = np.diff(offsets) > 0
                keys = np.zeros((len(part), bands), np.uint64)
                if filled.any():
                    for band in range(bands):
                        key = np.full(filled.sum(), band, np.uint64)
                        for factor in factors[band * rows : (band + 1) * rows]:
                            key = mix(key + np.minimum.reduceat(grams * factor, offsets[:-1][filled]))
                        keys[filled, band] = key
                ends = np.where(filled, bands, 0).cumsum()
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), keys[filled].ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["row"], pa.array(whole.view(np.int64)), pa.array(np.diff(offsets)), lists], ["doc_id", "row", "words", "grams", "bands"])

    known = docs.select("doc_id", "text", _row_key().alias("row"))
    signed = checkpointed(known.mapInArrow(sign, "doc_id long, row long, words long, grams long, bands array<long>"))
    # the first member stands for its class
    classes = signed.groupBy("words", "grams").agg(_first("doc_id", "row")).select("words", "grams", F.col("first.doc_id").alias("class_id"), F.col("first.row").alias("member"))
    first = signed.join(classes.select("member"), F.col("row") == F.col("member"), "left_semi").dropDuplicates(["row"])
    pairs, shared = _candidates(first, representatives)

    # a head that many are compared with is sent along with each portion of them
    sizes = pairs.groupBy("head").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    others = pairs.join(sizes, "head").select("head", F.pmod(F.xxhash64("row"), "tiles").alias("tile"), F.col("row").alias("node"))
    heads = sizes.select("head", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"), F.col("head").alias("node"))
    volume, mean_grams = signed.agg(F.coalesce(F.sum("grams"), F.lit(0)), F.coalesce(F.avg("grams"), F.lit(0.0))).first()
    bucket = F.pmod(F.xxhash64("head", "tile"), F.lit(max(1, math.ceil(volume * 8 / BUCKET_BYTES))))
    texts = known.join(others.unionByName(heads), F.col("row") == F.col("node")).dropDuplicates(["node", "head", "tile"]).select(bucket.alias("bucket"), "head", "tile", "node", "text")

    def compare(table: pa.Table) -> pa.Table:
        is_head = pc.equal(table["node"], table["head"])
        table = table.append_column("other", pc.invert(is_head)).sort_by([("head", "ascending"), ("tile", "ascending"), ("other", "ascending")])
        edges = np.append(np.flatnonzero(~table["other"].to_numpy()), len(table))
        grams, offsets, _ = ngram_sets(table["text"], n)
        similar = _linked(grams, offsets, edges, threshold)
        return table.select(["node", "head"]).rename_columns(["a", "b"]).filter(pa.array(similar))

    links = checkpointed(texts.groupBy("bucket").applyInArrow(compare, "a long, b long"))
    labels = components(links)
    if representatives is not None:
        # in smaller bands the representatives have met all others
        members = checkpointed(_in_mixed_bands(shared.where(F.col("count") > representatives + 1), labels))
        if members.limit(1).count():
            further = _compared_in_tiles(members, known, mean_grams, n, threshold).where("node != root")
            labels = components(links.unionByName(further.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    found = labels.select(F.col("node").alias("member"), "root", F.lit(1).cast("long").alias("n_links"))
    if count_links:
        large = labels.join(labels.groupBy("root").count().where("count > 2"), "root").select(F.col("root").alias("block"), "node")
        counts = _compared_in_tiles(large, known, mean_grams, n, threshold).groupBy("node").agg(F.sum("n").alias("n"))
        found = found.join(counts, F.col("member") == F.col("node"), "left").select("member", "root", F.coalesce("n", "n_links").alias("n_links"))
    named = classes.join(found, "member", "left").withColumn("root", F.coalesce("root", "member"))
    groups = named.groupBy("root").agg(_first("class_id", "member")).select("root", F.col("first.doc_id").alias("group_id"), F.col("first.row").alias("first_row"))
    return signed.drop("bands").join(named.join(groups, "root"), ["words", "grams"]).withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without near-duplicates: one row of each group stays, that with the
    least doc_id. Rows with a missing or repeated doc_id are judged by their own
    text. Rows without words stay too."""
    found = checkpointed(_grouped(docs, count_links=False, **settings).where("grams > 0").select("row", (F.col("row") != F.col("first_row")).alias("copy")))
    kept = docs.select(F.struct("*").alias("doc"), _row_key().alias("row")).join(found.where("copy").select("row").distinct(), "row", "left_anti")
    equal = found.where("not copy").groupBy("row").count().where("count > 1").select("row")
    if equal.limit(1).count():
        kept = kept.join(equal, "row", "left_anti").unionByName(kept.join(equal, "row", "left_semi").dropDuplicates(["row"]))
    return kept.select("doc.*")
