"""Personal data in texts: what has a known form, and words that give it away.

Patterns find mail addresses, IP addresses, card and phone numbers. Some words
stand next to one such value again and again and hardly anywhere else, say a name
or a nickname. How much a word tells about a value is the pointwise mutual
information of the two in the corpus. A word that tells nearly as much as the value
itself discloses it and is hidden as well.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.storage import checkpointed, slices, with_fields

KINDS = ("email", "ip", "card", "phone", "term")
AFTER_AT = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
#: Words on each side of a value that count as its surroundings.
NEAR = 5
#: Different surroundings in which a word must stand near a value; copies count once.
LEAST_PLACES = 3
#: Share of a value's own information that a word may give away.
DISCLOSURE = 0.9
BROADCAST_ROWS = 100_000
FOUND = "found array<struct<kind: int, start: int, end: int>>"


def _passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all values with a known form, by start, then kind."""
    found, last = [], 0
    for match in AFTER_AT.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((0, start, last))
    for match in IP.finditer(text):
        if all(len(x) <= 3 and int(x or "0") <= 255 for x in (y.lstrip("0") for y in match[0].split("."))):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[1], x[0]))


def surroundings(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, int, int]]:
    """For each value: itself, a word near it, a number for the words there, and how
    often the word stands there. Where a value's surroundings overlap, only the first
    counts a word that stands in both."""
    counted: dict[str, set[int]] = {}
    for _, start, end in spans:
        before = [*WORD.finditer(text, max(0, start - 200), start)][-NEAR:]
        after = [*WORD.finditer(text, end, end + 200)][:NEAR]
        words = [(x[0].lower(), x.end()) for x in before + after]
        place = zlib.crc32(" ".join(x for x, _ in words).encode())
        seen = counted.setdefault(text[start:end], set())
        times = dict.fromkeys((x for x, _ in words), 0)
        for word, at in words:
            times[word] += at not in seen
            seen.add(at)
        for word, n in times.items():
            yield text[start:end], word, place, n


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Columns value and term: words that tell nearly as much as the value itself.

    Counts cover all documents. With p(v) the share of words that stand near v, a
    term's information on v is log(p(v | term) / p(v)), at most -log p(v). Copies of
    a text add to all counts alike, but not to the different surroundings of v.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [x for text in batch["text"].drop_null().to_pylist() for x in surroundings(text, known_forms(text))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64(), pa.int64()))], ["value", "term", "place", "times"])

    near = docs.select("text").mapInArrow(gather, "value string, term string, place long, times long")
    places = near.groupBy("value", "term", "place").agg(F.sum("times").alias("times"), F.count("*").alias("values"))
    sums = places.groupBy("value", "term").agg(F.count("*").alias("places"), F.sum("times").alias("together"), F.sum("values").alias("values"))
    pairs = checkpointed(sums.where(F.col("places") >= LEAST_PLACES).drop("places"))
    terms = pairs.select("term").distinct()
    if not pairs.limit(1).count():
        return pairs.select("value", "term")
    few = terms.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
    # counted before the join, which then has one row for each term and not for each place
    counts = words.groupBy("term").agg(F.count("*").alias("n")).join(F.broadcast(terms) if few else terms, "term")
    total = docs.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 1
    own = pairs.groupBy("value").agg((F.max("values") * 2 * NEAR / total).alias("share"))
    told = F.log(F.least(F.lit(1.0), F.col("together") / F.col("n")) / F.col("share")) / -F.log("share")
    return pairs.join(counts, "term").join(own, "value").where("share < 1").where(told >= DISCLOSURE).select("value", "term")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``found``: kind (place in KINDS), start and end, in
    characters, of all personal data in the whole text, by start, then kind.

    A disclosing term counts in the documents that hold its value, wherever it does
    not touch a value. A null text has nothing; repeated rows are judged each.
    """
    docs = docs.drop("found")
    terms = checkpointed(disclosing_terms(docs))
    few = terms.limit(BROADCAST_ROWS + 1).collect()
    by_value: dict[str, set[str]] = {}
    if len(few) <= BROADCAST_ROWS:
        for r in few:
            by_value.setdefault(r["value"], set()).add(r["term"])
        docs = docs.withColumn("_terms", F.lit(None).cast("array<string>"))
    else:
        docs = _with_terms(docs, terms)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for cell, own in zip(batch["text"], batch["_terms"], strict=True):
                text = cell.as_py() or ""
                spans = known_forms(text)
                hidden = set(own.as_py() or ()).union(*(by_value.get(text[a:b], ()) for _, a, b in spans))
                if hidden:
                    covered = bytearray(len(text))
                    for _, a, b in spans:
                        covered[a:b] = b"\1" * (b - a)
                    spans += [(4, *m.span()) for m in WORD.finditer(text) if m[0].lower() in hidden and not any(covered[m.start() : m.end()])]
                    spans.sort(key=lambda x: (x[1], x[0]))
                rows.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            found = pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))
            names = [x for x in batch.schema.names if x != "_terms"]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), found], [*names, "found"])

    return docs.mapInArrow(find, with_fields(docs.drop("_terms"), FOUND))


def _with_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Each document's disclosing terms, by a shuffle of the values that it holds.
    Texts meet their terms by a digest: ids can be missing or repeated."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = zip(batch["_digest"].to_pylist(), batch["text"].fill_null("").to_pylist(), strict=True)
            rows = [(i, text[a:b]) for i, text in texts for _, a, b in known_forms(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(2)], ["_digest", "value"])

    docs = docs.withColumn("_digest", F.sha2("text", 256))
    held = docs.select("_digest", "text").mapInArrow(values, "_digest string, value string").distinct()
    own = held.join(terms, "value").groupBy("_digest").agg(F.collect_set("term").alias("_terms"))
    return docs.join(own, "_digest", "left").drop("_digest")


def report(docs: DataFrame) -> DataFrame:
    """Per document: the number of values of each known form, the digest of their
    spans, and all spans as text (kind:start:end, joined by commas)."""
    names = F.array(*map(F.lit, KINDS))

    def line(x: Column) -> Column:
        return F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("found", lambda x: x["kind"] < 4)
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id",
        *[count(i).alias(f"n_{x}") for i, x in enumerate(KINDS[:4])],
        F.sha2(F.array_join(F.transform(base, line), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", line), ",").alias("spans"),
    )


def hide_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in the text replaced by the name of
    its kind in brackets; where pieces overlap, by that of the first. A column
    ``n_chars`` follows the new text. Null texts stay null; a column ``found`` goes."""
    names = F.array(*[F.lit(f"[{x.upper()}]") for x in KINDS])

    def replaced(so_far: Column, x: Column) -> Column:
        between = F.substring(F.col("text"), so_far["last"] + 1, x["start"] - so_far["last"])
        name = F.concat(so_far["text"], between, F.get(names, x["kind"]))
        apart = x["start"] >= so_far["last"]
        return F.struct(F.when(apart, name).otherwise(so_far["text"]).alias("text"), F.greatest(so_far["last"], x["end"]).alias("last"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("last"))
    text = F.aggregate("found", start, replaced, lambda x: F.concat(x["text"], F.substring(F.col("text"), x["last"] + 1, F.lit(2**31 - 1))))
    found = find_personal_data(docs)
    hidden = found.withColumn("text", F.when(F.size("found") > 0, text).otherwise(F.col("text"))).drop("found")
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden
