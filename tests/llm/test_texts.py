"""Text operators against direct computations on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlift.llm import bpe, language, near_duplicates, personal_data
from cohortlift.llm.backoff_lm import DISCOUNTED, discounts, score_texts
from cohortlift.llm.decontaminate import find_contamination
from cohortlift.llm.fuzzy_hash import compare_with_edited, fingerprints, likeness
from cohortlift.llm.language import identify_languages
from cohortlift.llm.personal_data import find_personal_data, hide_personal_data
from cohortlift.llm.quality import judge_quality, prior_of_others, site_counts

ODD = [(None, "no id"), (-5, None), (-6, ""), (-7, " \t"), (-8, "Thé 中文 😀"), (-9, "x"), (-9, "x")]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows, with columns whose names the operators use themselves."""
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    return rows.selectExpr("*", "cast(null as string) lang", "cast(null as string) source", "0 as block", "1 as n_words", "2 as found", "3 as quality", "4 as _words", "5 as words", "6 as _row", "7 as row", "8 as _host", "9 as path", "10 as evidence", "11 as doc")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_odd_rows_pass_every_operator(spark, odd, tokenizer):
    items = spark.createDataFrame([("a", "no id"), ("b", None), (None, "x")], "item_id string, text string")
    labels = spark.createDataFrame([(-5, 1, None), (-9, None, 1)], "doc_id long, quality int, toxic int")
    for table, count in ((odd, len(ODD)), (odd.limit(0), 0)):
        for result in (
            score_texts(table),
            compare_with_edited(table),
            bpe.encode_and_decode(table, tokenizer),
            identify_languages(table, tokenizer),
            find_contamination(table, items),
            find_personal_data(table),
            hide_personal_data(table),
            judge_quality(table, labels),
        ):
            rows = result.collect()
            assert len(rows) == count
            if "path" in result.columns:
                assert {tuple(r[x] for x in ("_words", "words", "_row", "row", "_host", "path", "evidence", "doc")) for r in rows} <= {tuple(range(4, 12))}
        assert set(near_duplicates.keep_one_of_each(table).columns) == set(table.columns)
        assert len(near_duplicates.near_duplicates(table).collect()) == count
    assert [r.doc_id for r in find_contamination(odd, items).where("contaminated").collect()] == [None]


def test_language_model_equals_a_direct_computation(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.limit(80).collect()] + [(-5, None), (-7, "The the THE")]
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "</s>"] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    words, pairs = Counter(), Counter()
    for i, text in tokens.items():
        if not held[i]:
            words.update(text)
            pairs.update(zip(["<s>", *text], text, strict=False))
    total = sum(words.values())
    factor = discounts(np.array([sum(n == r for n in pairs.values()) for r in range(1, DISCOUNTED + 2)]))
    successors: dict[str, dict[str, int]] = {}
    for (first, second), n in pairs.items():
        successors.setdefault(first, {})[second] = n

    def base(word: str) -> float:
        return (words[word] + 0.5) / (total + 0.5 * (len(words) + 1))

    def model(first: str) -> tuple[dict[str, float], float]:
        seen = successors.get(first)
        if not seen:
            return {}, 1.0
        kept = {w: n * (factor[n] if n <= DISCOUNTED else 1) for w, n in seen.items()}
        count = sum(seen.values())
        count += sum(kept.values()) > count - 1e-9
        chances = {w: n / count for w, n in kept.items()}
        return chances, (1 - sum(chances.values())) / (1 - sum(map(base, seen)))

    models = {w: model(w) for w in ["<s>", *words]}
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in tokens.items():
        score = 0.0
        for first, second in zip(["<s>", *text], text, strict=False):
            chances, backoff = models.get(first, ({}, 1.0))
            score += math.log10(chances.get(second) or backoff * base(second))
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.held_out) == (len(text), sum(words[w] > 0 for w in text), total, held[i])
        assert row.base_score == pytest.approx(sum(math.log10(base(w)) for w in text))
        assert row.score == pytest.approx(score)
    # chances after a word sum to one over the known words and one unknown
    chances, backoff = models["the"]
    assert sum(chances.get(w) or backoff * base(w) for w in [*words, "unknown"]) == pytest.approx(1)


def test_triples_back_off_to_pairs_and_those_to_words(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.limit(60).collect()] + [(-5, None), (-7, "The the THE"), (-8, "the the the the the")]
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "</s>"] for i, t in rows}
    learned = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    words = Counter(w for t in learned for w in t)
    total = sum(words.values())
    tables: dict[int, dict[tuple, Counter]] = {1: {}, 2: {}}
    for text in learned:
        padded = ["<s>", *text]
        for n, table in tables.items():
            for i in range(n, len(padded)):
                table.setdefault(tuple(padded[i - n : i]), Counter())[padded[i]] += 1
    factors = {n: discounts(np.array([sum(c == r for x in t.values() for c in x.values()) for r in range(1, DISCOUNTED + 2)])) for n, t in tables.items()}
    weights: dict[tuple, tuple] = {}

    def chance(context: tuple, word: str) -> float:
        if not context:
            return (words[word] + 0.5) / (total + 0.5 * (len(words) + 1))
        seen = tables[len(context)].get(context)
        if not seen:
            return chance(context[1:], word)
        if context not in weights:
            kept = {w: n * (factors[len(context)][n] if n <= DISCOUNTED else 1) for w, n in seen.items()}
            count = sum(seen.values())
            count += sum(kept.values()) > count - 1e-9
            own = {w: n / count for w, n in kept.items()}
            weights[context] = own, (1 - sum(own.values())) / (1 - sum(chance(context[1:], w) for w in seen))
        own, weight = weights[context]
        return own.get(word) or weight * chance(context[1:], word)

    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), order=3).collect()}
    for i, text in tokens.items():
        padded = ["<s>", *text]
        assert found[i] == pytest.approx(sum(math.log10(chance(tuple(padded[max(0, j - 2) : j]), padded[j])) for j in range(1, len(padded))))
    context = max(tables[2], key=lambda x: len(tables[2][x]))
    assert sum(chance(context, w) for w in [*words, "unknown"]) == pytest.approx(1)


def test_edited_texts(docs, odd):
    rows = {r.doc_id: r for r in compare_with_edited(docs).collect()}
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    for i, (doc_id, text) in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][1][:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    near = sorted(r.near_edited for r in rows.values())
    assert near[len(near) // 2] > 0.4 > 0.1 > sorted(r.near_next for r in rows.values())[len(near) // 2]
    assert likeness("2:ABCDEFGH:ABCD", "2:ABCDEFGH:ABCD") == 1.0


def test_fingerprints_cover_all_of_a_repetitive_text():
    line = "".join(random.Random(4).choices("abcdefgh ", k=60))
    texts = [line * 800, line * 400 + "z" * 24000]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    one, other = fingerprints(data, np.array([0, len(texts[0]), len(data)]))
    assert 0.6 < likeness(one, other) < 0.7


@pytest.mark.parametrize("piece", [1 << 16, 7])
def test_tokens_equal_those_of_the_library(docs, tokenizer, monkeypatch, piece):
    monkeypatch.setattr(bpe, "PIECE", piece)
    vocabulary, library = bpe.Vocabulary(tokenizer), Tokenizer.from_file(tokenizer)
    encoder, decoder = bpe.Encoder(vocabulary), bpe.Decoder(vocabulary)
    rng = random.Random(1)
    parts = [*"abst'lvredm  \n\t0129.!?-<|>éÉßİΣςσçñ½²́　中😀", "'re", "'ll", "<|endoftext|>", "the", "tion"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(800)]
    texts += ["a" * 3000 + " " + "!?" * 2000, "thetion" * 900 + "é" * 500, *(r.text for r in docs.limit(20).collect())]
    for text in texts:
        ids = encoder.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(ids).cast("I")) == expected
        assert "".join(decoder.decode(ids)) == library.decode(expected, skip_special_tokens=False)


def test_benchmark_windows(spark, data_root):
    folder = data_root / "sf0.01"
    docs, items = (spark.read.parquet(str(folder / f"{x}.parquet")) for x in ("documents", "benchmark"))

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict[tuple, set] = {}
    for item in items.collect():
        own = words(item.text)
        for i in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item.item_id))
    sizes, found = set(map(len, windows)), {r.doc_id: r for r in find_contamination(docs, items).collect()}
    for doc in docs.collect():
        own, hit, ids = words(doc.text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if one := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    ids |= one
        row = found[doc.doc_id]
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(ids))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()


def test_benchmark_copies_with_a_final_sigma(spark):
    # in lower case a sigma differs by what follows it
    copies = ["a b c d e f g h i j k Ο.Σ. l", "ΟΔΟΣ.ΑΒΓ b c d e f g h i j k"]
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = find_contamination(rows, rows.selectExpr("doc_id as item_id", "text"))
    assert all(r.n_words == r.n_hit > 10 for r in found.collect())


def test_chances_of_words_sum_over_all_segmentations():
    rng = random.Random(6)
    known = {bytes([i]) for i in range(256)} | {x.encode() for x in ("ab", "abc", "bca", "cabcabca", "é", "aé", "abcabcabcabc")}
    pieces = language.as_pieces(known)
    chance = dict(zip(pieces.hashes.tolist(), rng.choices([0.1, 0.2, 0.05], k=len(pieces.hashes)), strict=True))
    of = {x: chance[int(language.as_pieces({x}).hashes[0])] for x in known}

    def total(word: bytes) -> float:
        return sum(of[word[:i]] * total(word[i:]) for i in range(1, len(word) + 1) if word[:i] in known) if word else 1.0

    texts = ["".join(rng.choices(["a", "b", "c", "é", "abc"], k=rng.randint(1, 6))) for _ in range(60)] + ["abcabcabcabc"]
    words, row, text = language.cut_words(pa.array(texts))
    _, whole = language.forward(language.find_pieces(words, pieces), language.lengths(words), np.array(list(chance.values()))[:, None])
    assert text.tolist() == list(range(61))
    assert whole[row, 0] == pytest.approx([total(x.encode()) for x in texts])


def test_long_words_are_cut_between_characters():
    texts = ["中文字" * 40, "a" + "😀é" * 50, "b" * 70]
    words, row, text = language.cut_words(pa.array(texts))
    parts = [[], [], []]
    for r, t in zip(row, text, strict=True):
        parts[t].append(words[r].tobytes().rstrip(b"\0").decode())
    assert ["".join(x) for x in parts] == texts
    assert all(len(x.encode()) <= language.LONGEST_WORD for part in parts for x in part)


def test_held_out_languages(spark, data_root, tokenizer):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    found = identify_languages(docs, tokenizer).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)


def similar_texts(count: int, edits: list[int]) -> tuple[list, dict, dict, dict]:
    """Copies of a few texts with some words replaced; each one's class, links and group by all pairs."""
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(120)] for _ in range(5)]
    rows = []
    for i in range(count):
        words = list(base[i % 5])
        for _ in range(rng.choice(edits)):
            words[rng.randrange(120)] = f"x{i}"
        rows.append((i, " ".join(words)))
    sets = {i: frozenset(tuple(t.split()[k : k + 5]) for k in range(116)) for i, t in rows}
    first = {}
    for i, t in rows:
        first.setdefault(t, i)
    links = {i: [j for j in first.values() if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in first.values()}
    group = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += links[j]
    return rows, {i: first[t] for i, t in rows}, links, {i: group[first[t]] for i, t in rows}


@pytest.mark.parametrize("tile", [3, 1024])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rows, first, links, group = similar_texts(80, [0, 0, 1, 2])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, representatives=None).collect()}
    assert {i: (first[i], len(links[first[i]]), group[i]) for i, _ in rows} == {i: (r.class_id, r.n_links, r.group_id) for i, r in found.items()}
    # first compared with a few representatives, they have the same links and groups
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.group_id) for r in found} == {i: (first[i], len(links[first[i]]), group[i]) for i, _ in rows}


def test_few_comparisons_keep_similar_texts_together(spark):
    # heavily edited copies: most pairs share a band, and few are similar
    rows, first, links, group = similar_texts(1200, [0, 1, 3, 5, 8])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = [(i, j) for i, others in links.items() for j in others]
    assert sum(found[i].group_id == found[j].group_id for i, j in pairs) > 0.99 * len(pairs)
    assert all(group[i] <= r.group_id for i, r in found.items())
    # links between texts that represent no band count too
    assert sum(found[i].n_links for i in links) / 2 > 0.99 * len(pairs) / 2
    assert all(found[i].n_links <= len(others) for i, others in links.items())


def test_one_of_each_group_stays_whatever_represents_a_band(spark):
    rows, _, links, group = similar_texts(300, [0, 1, 3, 5, 8])
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), representatives=1)
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_copies_under_missing_and_repeated_ids(spark):
    one, other, third = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    rows = [(1, one), (1, one), (2, one + " more"), (2, other), (None, one), (None, third), (None, third + " more"), (None, " \t"), (3, None), (3, "")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 6 and {(1, one), (2, other), (None, " \t"), (3, None), (3, "")} < {tuple(r) for r in kept}
    assert sum((r.text or "").startswith(third) for r in kept) == 1


def test_personal_data(spark):
    # made-up addresses and numbers
    text = "Mail a.b@x.org or +1 (706) 555-3138, from 10.0.0.7 not 10.0.0.999; card 4644348398010899."
    row = hide_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text.startswith("Mail [EMAIL] or [PHONE], from [IP] not 10.0.0.999; card ")
    rows = [(i, f"word{i} {'abcdefgh'[i % 8] * 4} Zorblax writes to z@x.org from {'qrstuvwx'[i % 8] * 5}") for i in range(8)]
    rows += [(100 + i, "writes to from and so on " * 20) for i in range(50)]
    hidden = {r.doc_id: r.text for r in hide_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zorblax" not in hidden[i] and "writes" in hidden[i] for i in range(8))
    # copies of the texts with the name do not bring it back
    copies = [(1000 * k + i, text) for k in range(3) for i, text in rows[:8]] + rows[8:]
    hidden = [r.text for r in hide_personal_data(spark.createDataFrame(copies, "doc_id long, text string")).collect() if "[EMAIL]" in r.text]
    assert len(hidden) == 24 and all("Zorblax" not in x and "writes" in x for x in hidden)


def plain_forms(text: str) -> list[tuple[int, int, int]]:
    """Every kind by its plain pattern: slow, but easy to check."""
    def digits(found: str) -> list[int]:
        return [int(x) for x in found if x in "0123456789"]

    def luhn(found: str) -> bool:
        return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(digits(found)))) % 10 == 0

    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(y) <= 255 for y in x.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(x)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15)]
    return sorted(((i, *m.span()) for i, (form, fits) in enumerate(kinds) for m in re.finditer(form, text) if fits(m[0])), key=lambda x: (x[1], x[0]))


def test_known_forms_equal_plain_patterns():
    rng = random.Random(5)
    texts = ["".join(rng.choices(["0", "1", "25", "255", "4111", "9", ".", ".", "-", " ", "+", "@", "a", "b.c", "(", ")"], k=rng.randint(1, 40))) for _ in range(20_000)]
    texts += ["card 4111 1111 1111 1111", "000255.1.1.01", "é" + "0" * 4000 + ".1.1.1"]
    assert [personal_data.known_forms(x) for x in texts] == [plain_forms(x) for x in texts]


def test_known_forms_in_very_long_runs_of_digits():
    # addresses with more digits than Python turns into numbers, and none for a million digits
    assert personal_data.known_forms("0" * 5000 + ".1.1.1") == [(1, 0, 5006)]
    assert personal_data.known_forms("1" * 5000 + ".1.1.1") == []
    started = time.monotonic()
    assert personal_data.known_forms("7" * 1_000_000) == []
    assert time.monotonic() - started < 5


def test_many_disclosing_terms_give_the_same_spans(spark, monkeypatch):
    # made-up addresses; ids are missing or shared
    rows = [(None if i % 2 else 7, f"{'abcdefgh'[i % 8] * 4} {name} writes to {name[0]}@x.org from {'qrstuvwx'[i % 8] * 5}") for i in range(8) for name in ("Zorblax", "Quimby")]
    rows += [(7, "Zorblax and Quimby"), (None, "Zorblax and Quimby"), (None, None)] + [(100 + i, "writes to from and so on " * 20) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few = sorted(map(str, find_personal_data(docs).collect()))
    monkeypatch.setattr(personal_data, "BROADCAST_ROWS", 0)
    assert sorted(map(str, find_personal_data(docs).collect())) == few
    assert sum("kind=4" in x for x in few) == 16


def test_quality_rejects_junk_and_keeps_the_rest(spark, data_root):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.01" / f"{x}.parquet")) for x in ("documents", "labels"))
    judged = judge_quality(docs, labels).join(labels.withColumnRenamed("quality", "label"), "doc_id").collect()
    good = [r.keep for r in judged if r.label == 1 and r.toxic == 0]
    bad = [r.keep for r in judged if r.label == 0]
    assert sum(good) > 0.97 * len(good) and sum(bad) < 0.05 * len(bad)


def priors(spark, rows: list[tuple[str, str, float]]) -> dict[str, list[float]]:
    judged = spark.createDataFrame(rows, "host string, path string, chance double")
    sites, found = site_counts(judged)
    joined = judged.select("path", "chance").join(sites.drop("squares"), "path")
    out: dict[str, list[float]] = {}
    for r in joined.select("path", prior_of_others(F.col("chance"), found).alias("prior")).collect():
        out.setdefault(r.path, []).append(r.prior)
    return out


def test_sites_of_one_document_keep_the_prior_of_all(spark):
    rng = random.Random(1)
    rows = [(f"h{i}", f"h{i}", rng.random() ** 0.3) for i in range(1000)]
    mean = sum(x[2] for x in rows) / 1000
    assert all(x == pytest.approx([mean]) for x in priors(spark, rows).values())


def test_sites_with_many_documents_have_their_own_prior(spark):
    rng = random.Random(2)
    rows = [(f"h{i}", f"h{i}/{k}", min(max(rng.gauss(0.2 + 0.6 * (i % 2), 0.1), 0.0), 1.0)) for i in range(30) for k in range(2) for _ in range(20)]
    rows += [("new", "new", 0.0), ("odd", "odd/a", 0.9)]
    found = priors(spark, rows)
    assert all(abs(x - (0.2 + 0.6 * (i % 2))) < 0.1 for i in range(30) for k in range(2) for x in found[f"h{i}/{k}"])
    # a single document's own evidence isn't part of its site's prior
    assert 0.4 < found["new"][0] < 0.6 and 0.4 < found["odd/a"][0] < 0.6
