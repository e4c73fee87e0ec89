"""Groups of spelling variants, found with FM-indexes of the vocabulary.

Words that differ by one inserted, deleted or replaced letter share their first or their last
letters. Words are dealt out by these, and each portion of the vocabulary gets two indexes: of
its words one after another, and of the same words reversed, so that a match can grow in both
directions. A search matches one half of a word exactly, as an interval of ranks among all
suffixes, and extends it across the other half, where one letter may differ.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.decontaminate import small
from cohortlift.llm.storage import checkpointed

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of a portion, and the most that may share their first or last letters in one.
PORTION = 16_000
#: Letters that words share at one end, if they differ by one letter: half of the shortest.
SHORTEST = 6


class Index:
    """Suffix ranks of words that stand in a ring, each after a delimiter (code 0).

    Row r of ``step`` has, for each code, the first rank of the suffixes that begin with it and
    continue like one of a rank below r. So two rows take an interval one letter to the left.
    """

    def __init__(self, codes: np.ndarray):
        n, rank, width = len(codes), codes, 1
        while width == 1 or rank.max() < n - 1:
            rank = np.unique(rank.astype(np.int64) * n + np.roll(rank, -width), return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank)
        self.step = np.zeros((n + 1, codes.max() + 1), np.int32)
        self.step[np.arange(1, n + 1), codes[order - 1]] = 1
        np.cumsum(self.step, axis=0, out=self.step)
        self.step += np.concatenate([[0], np.cumsum(np.bincount(codes))[:-1]]).astype(np.int32)
        self.word = np.cumsum(codes == 0)[order] - 1


def search(codes: np.ndarray, first: np.ndarray, length: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Pairs of words, as two rows, that differ by one letter among the first ``free`` ones of
    the first word: another letter stands there, or the second word lacks it.

    ``codes`` are the words in a ring, ``first`` says where each begins. Of two words with
    different letters only the one with the smaller code finds the other.
    """
    index = Index(codes)
    step, words = index.step, np.arange(len(first))
    low, high = np.zeros(len(first), np.int32), np.full(len(first), len(first), np.int32)
    for back in range(1, int((length - free).max()) + 1):
        here = np.flatnonzero(back <= length - free)
        code = codes[first[here] + length[here] - back]
        low[here], high[here] = step[low[here], code], step[high[here], code]

    found = []
    same, changed = (words, low, high), (words[:0], low[:0], high[:0])
    for back in range(1, int(free.max()) + 1):
        word, low, high = (x[back <= free[same[0]]] for x in same)
        code = codes[first[word] + free[word] - back]
        lows, highs = step[low], step[high]
        other = (highs > lows) & (np.arange(step.shape[1]) > code[:, None])
        row, letter = np.nonzero(other)
        # a changed word goes on exactly
        old, begin, end = changed
        next_code = codes[first[old] + free[old] - back]
        parts = [(old, step[begin, next_code], step[end, next_code]), (word[row], lows[row, letter], highs[row, letter]), (word, low, high)]
        old, begin, end = (np.concatenate(x) for x in zip(*parts, strict=True))
        some = end > begin
        old, begin, end = old[some], begin[some], end[some]
        # before the first letter stands the delimiter
        done = free[old] == back
        start, stop = step[begin[done], 0], step[end[done], 0]
        found.append(np.stack([old[done], index.word[np.minimum(start, len(codes) - 1)]])[:, stop > start])
        changed = old[~done], begin[~done], end[~done]
        every = np.arange(len(word))
        same = word, lows[every, code], highs[every, code]
    return np.hstack(found)


def near_pairs(words: pa.Array) -> np.ndarray:
    """All pairs of distinct words that differ by one letter, once each, as two rows of places."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ring = ["\n" + "\n".join(x.to_pylist()) for x in (words, pc.utf8_reverse(words))]
    letters = np.frombuffer("".join(ring).encode("utf-32-le"), np.uint32)
    codes = np.unique(letters, return_inverse=True)[1].reshape(2, -1)
    first = np.cumsum(length + 1) - length
    half = length // 2
    pairs = np.hstack([search(codes[0], first, length, half), search(codes[1], first, length, length - half)])
    pairs = np.unique(np.sort(pairs, axis=0), axis=1)
    return pairs[:, pairs[0] < pairs[1]]


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """Columns word and n: runs of letters in all texts, with A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"))).alias("run"))
    long_ones = runs.where(F.length("run") >= least_length).groupBy(small(F.col("run")).alias("word"))
    return long_ones.agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def dealt(words: DataFrame) -> DataFrame:
    """``words`` with the column ends, so that any two that differ by one letter share a value
    of it, and no more than about PORTION words do.

    Ends are a number of first letters and one of last letters. All words share three of either.
    Where too many have the same ends, they are dealt again by one more letter at the front, and by
    one more at the back: two words that differ by one letter share one of these too. Only
    words that have no two letters between their ends stay, which are few.
    """
    ends = F.concat_ws("\n", F.substring("word", 1, F.col("front")), F.expr("right(word, back)"), "front", "back")

    def with_ends(table: DataFrame, fronts: list) -> DataFrame:
        sides = F.explode(F.array(*[F.struct(a.alias("front"), b.alias("back")) for a, b in fronts]))
        return table.select("word", "n", sides.alias("side")).select("word", "n", "side.*").withColumn("ends", ends)

    share = F.lit(SHORTEST // 2)
    rows, settled = with_ends(words, [(share, F.lit(0)), (F.lit(0), share)]), None
    while True:
        rows = checkpointed(rows)
        crowded = checkpointed(rows.where(F.length("word") > F.col("front") + F.col("back") + 1).groupBy("ends").count().where(F.col("count") > PORTION).select("ends"))
        if not crowded.limit(1).count():
            return rows if settled is None else settled.unionByName(rows)
        calm = rows.join(crowded, "ends", "left_anti")
        again = rows.join(crowded, "ends", "left_semi")
        between = F.length("word") - F.col("front") - F.col("back")
        calm = calm.unionByName(again.where(between <= 1))
        settled = calm if settled is None else settled.unionByName(calm)
        one_more = [(F.col("front") + 1, F.col("back")), (F.col("front"), F.col("back") + 1)]
        rows = with_ends(again.where(between >= 1), one_more)


def near_words(words: DataFrame) -> DataFrame:
    """For ``words`` (distinct word of SHORTEST letters or more, n): word, near and near_n, one
    row for each other word that differs by one letter."""
    rows = dealt(words)
    count = max(1, math.ceil(rows.count() / PORTION))

    def pair(table: pa.Table) -> pa.Table:
        table = table.group_by("word").aggregate([("n", "min")]).combine_chunks()
        word, n = table["word"].combine_chunks(), table["n_min"].combine_chunks()
        a, b = near_pairs(word)
        return pa.table({"a": word.take(a), "b": word.take(b), "a_n": n.take(a), "b_n": n.take(b)}).cast(PAIRS)

    found = rows.withColumn("portion", F.pmod(F.xxhash64("ends"), F.lit(count))).select("portion", "word", "n").groupBy("portion")
    one_way = found.applyInArrow(pair, "a string, b string, a_n long, b_n long")
    # two words can share both ends; order makes their rows alike
    one_way = one_way.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.when(F.col("a") < F.col("b"), F.col("a_n")).otherwise(F.col("b_n")).alias("a_n"), F.when(F.col("a") < F.col("b"), F.col("b_n")).otherwise(F.col("a_n")).alias("b_n")).distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return one_way.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """Columns word and root for ``forms`` (word, form): where the forms of forms end.

    Each pass doubles the steps taken, and a form is several times as frequent as its word, so a few do.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def group_spellings(docs: DataFrame, least_length: int = SHORTEST, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """One row for each frequent word: word, form, root, n, n_near and form_n.

    Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF) in the texts, with A-Z in lower
    case, of at least ``least_length`` letters and with ``n`` of at least ``least_count`` uses.
    ``n_near`` counts the others that differ by one inserted, deleted or replaced letter. If the
    most frequent of them (the first in code-point order of equal ones) has at least ``dominance``
    times the word's uses, it is the word's ``form`` and has ``form_n`` uses. ``root`` is where the
    forms of forms end: it names the group, and is the word itself if it has no form.

    Null texts have no words; repeated rows count each; other columns are ignored. Without words
    the result is empty. ``least_length`` can't be below SHORTEST, ``dominance`` not below 2.
    """
    if least_length < SHORTEST or dominance < 2:
        raise ValueError(f"words need {SHORTEST} letters or more, and forms at least twice a word's uses")
    words = checkpointed(count_words(docs, least_length, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    has_form = -F.col("best.less") >= dominance * F.col("n")
    known = checkpointed(words.join(near, "word", "left").select("word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, -F.col("best.less")).alias("form_n")))
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


PAIRS = pa.schema([("a", pa.string()), ("b", pa.string()), ("a_n", pa.int64()), ("b_n", pa.int64())])
