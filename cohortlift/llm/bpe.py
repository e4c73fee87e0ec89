"""Byte-pair encoding and decoding as streams, in constant memory.

A token is stable once the symbols after it can no longer change it. How many
symbols that takes follows from the merge list: a merge at the end of a token can
only be pre-empted by an earlier merge that begins with a piece on the token's
right edge, and so on with ever earlier merges. The encoder holds back that many
symbols and emits the rest, so even an endless word needs a short buffer.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.storage import with_fields

#: Text taken in at once, in characters.
PIECE = 1 << 16
#: Words whose tokens an encoder remembers, and the longest such word.
REMEMBERED, LONGEST = 1 << 18, 64
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    letters = {x: chr(x) for x in shown} | {x: chr(256 + i) for i, x in enumerate(hidden)}
    return [letters[x] for x in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols after a token that can still change it, at most.

    For each merge in order: its right part's own symbols, and what can change that
    part by earlier merges that begin on its right edge.
    """
    size: dict[str, int] = {}
    right_part: dict[str, str] = {}
    reach: dict[str, int] = {}
    most = 0
    for left, right in merges:
        edge, further = right, 0
        while edge:
            further = max(further, reach.get(edge, 0))
            edge = right_part.get(edge, "")
        now = size.get(right, 1) + further
        reach[left] = max(reach.get(left, 0), now)
        most = max(most, now)
        size.setdefault(left + right, size.get(left, 1) + size.get(right, 1))
        right_part.setdefault(left + right, right)
    return most


class Vocabulary:
    """A tokenizer file's merges, ids, word end and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.lookahead = sufficient_lookahead(merges) + 1  # one more: the last symbol of a word differs
        self.byte_level = (content.get("decoder") or {}).get("type") == "ByteLevel"
        self.pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]


class Encoder:
    """Turns a stream of text into ids. The text comes in pieces of any size."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.letters = byte_letters()
        self.words = regex.compile(vocabulary.pattern)
        # the same for text in ASCII and lower case, which the standard module reads faster
        self.ascii_words = re.compile(vocabulary.pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.open_end = regex.compile(r"[\p{L}]+|[^\s\p{L}\p{N}]+")
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges, earliest first, and of equal ones the leftmost."""
        rank, none = self.vocabulary.ranks.get, len(self.vocabulary.ranks)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def word(self, parts: Iterable[str]) -> Iterator[int]:
        """Ids of one word that comes in parts; each goes out once it is stable."""
        ids, ahead = self.vocabulary.ids, self.vocabulary.lookahead
        held: list[str] = []
        for part in parts:
            held += [self.letters[x] for x in part.encode()]
            size = 2 * ahead + LONGEST
            while len(held) > size:
                done = 0
                for token in self.merged(held[:size]):
                    if done + len(token) > size - ahead:
                        break
                    done += len(token)
                    yield ids[token]
                held = held[done:]
        if held:
            held[-1] += self.vocabulary.word_end
            yield from (ids[token] for token in self.merged(held))

    def remembered(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = array("I", self.word([word])).tobytes()
            if len(word) <= LONGEST:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = found
        return found

    def text(self, pieces: Iterable[str]) -> Iterator[bytes]:
        """Ids, four bytes each, of a normalised text without special tokens."""
        held = ""
        pieces = iter(pieces)
        for piece in pieces:
            held += piece
            # a word is complete if another begins three characters before the end: 're is the longest fixed one
            cut = max(held.rfind(" ", 0, -3), 0)
            if not cut and len(held) > PIECE:
                word = self.words.search(held)
                if word and word.end() >= len(held) - 3 and self.open_end.fullmatch(word[0]):
                    kind = regex.compile(r"[\p{L}]+" if word[0][0].isalpha() else r"[^\s\p{L}\p{N}]+")
                    rest: list[str] = []
                    yield array("I", self.word(self._to_word_end(word[0] + held[word.end() :], pieces, kind, rest))).tobytes()
                    held = rest[0]
                    continue
                cut = self._last_start(held)
            yield self.whole_words(held[:cut])
            held = held[cut:]
        yield self.whole_words(held)

    def whole_words(self, text: str) -> bytes:
        words = (self.ascii_words if text.isascii() else self.words).findall(text)
        try:
            return b"".join([self.known[x] for x in words])
        except KeyError:
            return b"".join(map(self.remembered, words))

    def _last_start(self, held: str) -> int:
        """Where the last word begins that surely doesn't change with more text."""
        start = 0
        for match in self.words.finditer(held):
            if match.end() > len(held) - 3:
                return match.start()
            start = match.end()
        return start

    @staticmethod
    def _to_word_end(held: str, pieces: Iterator[str], kind: regex.Pattern, rest: list[str]) -> Iterator[str]:
        while True:
            match = kind.match(held)
            if match:
                yield match[0]
                held = held[match.end() :]
            if held:
                break
            held = next(pieces, None)
            if held is None:
                held = ""
                break
        rest.append(held)

    def normalised(self, text: str) -> Iterator[str]:
        """Composed characters in lower case, in pieces that begin with an ASCII
        character, which never joins the one before it. White space stays as it is:
        it only parts words."""
        start = 0
        while start < len(text):
            end = start + PIECE
            while end < len(text) and text[end] > "\x7f":
                end += 1
            yield unicodedata.normalize("NFC", text[start:end]).replace("Σ", "σ").lower()
            start = end

    def encode(self, text: str) -> bytes:
        """All ids of a text, four bytes each, in little-endian order."""
        out, start = [], 0
        for match in self.special.finditer(text):
            out += self.text(self.normalised(text[start : match.start()]))
            out.append(array("I", [self.vocabulary.special[match[0]]]).tobytes())
            start = match.end()
        out += self.text(self.normalised(text[start:]))
        return b"".join(out)


class Decoder:
    """Turns a stream of ids into text. Byte-level vocabularies give bytes, and an
    incremental UTF-8 decoder holds back unfinished characters; the tokens of
    other vocabularies are texts, joined by a blank."""

    def __init__(self, vocabulary: Vocabulary):
        names = {i: x for x, i in vocabulary.ids.items()}
        special = {i: x for x, i in vocabulary.special.items()}
        self.byte_level = vocabulary.byte_level
        if self.byte_level:
            values = {letter: i for i, letter in enumerate(byte_letters())}
            self.pieces = {i: bytes(values[c] for c in x) for i, x in names.items()} | {i: x.encode() for i, x in special.items()}
        else:
            self.pieces = names | special

    def decode(self, ids: bytes) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), 4 * PIECE):
            tokens = memoryview(ids)[start : start + 4 * PIECE].cast("I")
            if self.byte_level:
                yield state.decode(b"".join(map(self.pieces.__getitem__, tokens)))
            else:
                yield " " * bool(start) + " ".join(map(self.pieces.__getitem__, tokens))
        yield state.decode(b"", True)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text with the tokenizer file at the local path
    ``tokenizer`` and decode the ids again; return the number of ids and digests of
    the ids (little-endian unsigned 32-bit) and of the decoded text (UTF-8).

    Special tokens count where their strings stand in a text, and none are added. A
    null text counts as empty and gives no ids. Rows stay as they are, repeated ones
    included; an empty table gives an empty one. Other columns are ignored.
    """
    return encoded(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256"
    )


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with two more columns, which replace others of their names: ``ids``
    (binary, four bytes each) and ``decoded_sha256``. Nulls are as in
    ``encode_and_decode``."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]
    docs = docs.drop("ids", "decoded_sha256")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(SparkFiles.get(name))
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = [encoder.encode(x.as_py() or "") for x in part["text"]]
                digests = []
                for x in ids:
                    digest = hashlib.sha256()
                    for text in decoder.decode(x):
                        digest.update(text.encode())
                    digests.append(digest.hexdigest())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), pa.array(digests, pa.string())], [*part.schema.names, "ids", "decoded_sha256"])

    return docs.mapInArrow(encode, with_fields(docs, "ids binary, decoded_sha256 string"))
