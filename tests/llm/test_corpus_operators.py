"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import repeat_removal, topk_search
from staylens.llm.blocks import in_blocks
from staylens.llm.decontaminate import MASKS, benchmark_overlaps, longest_stretch, without_benchmark
from staylens.llm.language_id import fit_languages, identify_languages
from staylens.llm.license_scan import scan_licenses
from staylens.llm.license_texts import BSD_2, KNOWN_LICENSES, MIT
from staylens.llm.log_bilinear import CLASSES, OUTPUTS, Tokens, contexts, growth, log_probabilities, new_model, score_documents, sum_rows
from staylens.llm.near_dedup import near_duplicates
from staylens.llm.repeat_removal import remove_repeats
from staylens.llm.token_codec import decode_documents, encode_and_decode, encode_documents
from staylens.llm.token_counts import count_tokens
from staylens.llm.token_machine import TokenMachine
from staylens.llm.topk_search import top_k
from staylens.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from staylens.llm.words import segments, word_hashes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, n_tokens string, kept string, score string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(source: random.Random, count: int, vocabulary: str = "abcdefgh") -> str:
    return " ".join("".join(source.choices(vocabulary, k=4)) for _ in range(count))


def documents(spark, texts):
    """Rows (id, text) with extra columns named like results."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


ODD_TEXTS = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "naïve café 中文 😀 \x00 a", 6: "It's <|endoftext|> fine", 7: "a" * 3000, 8: "word " * 4000}


def test_word_hashes_are_the_same_for_any_segment_size():
    texts = pa.array([*ODD_TEXTS.values(), "a b", "ab"])
    hashes, bounds = word_hashes(texts)
    assert np.diff(bounds).tolist() == [len(words_of(t)) for t in texts.to_pylist()]
    assert np.array_equal(hashes, np.concatenate([s.hashes for s in segments(texts, 64)]))
    assert len(set(hashes.tolist())) == len({w for t in texts.to_pylist() for w in words_of(t)})


def test_machine_tokenises_as_the_library():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        machine = TokenMachine(file.read())
    library = Tokenizer.from_file(TOKENIZER)
    source = random.Random(3)
    letters = "ab  'stdrelv\n\r\x1c\x85²½Ⅳ一é😀_-!09　"
    texts = [t or "" for t in ODD_TEXTS.values()] + ["".join(source.choices(letters, k=source.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(machine.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_and_round_trip(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    docs = documents(spark, [*ODD_TEXTS.items(), (None, "no id"), (4, "one")])
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in [*ODD_TEXTS.items(), (None, "no id"), (4, "one")])
    counted = count_tokens(docs, TOKENIZER).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in counted) == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in counted)
    decoded = decode_documents(encode_documents(docs, TOKENIZER), TOKENIZER).collect()
    assert Counter(encode_and_decode(docs, TOKENIZER).collect()) == Counter(decoded)
    assert Counter((r.doc_id, r.text) for r in decoded) == Counter((i, t or "") for i, t in [*ODD_TEXTS.items(), (None, "no id"), (4, "one")])


@pytest.mark.parametrize("block_bytes", [700, 8 << 20])
def test_repeats_are_removed_as_by_brute_force(spark, block_bytes):
    source = random.Random(5)
    shared = sentence(source, 30)
    texts = dict(ODD_TEXTS)
    for i in range(10, 30):
        cut = source.randint(0, 80)
        texts[i] = f"{sentence(source, 12)} {shared[cut : cut + source.randint(40, 70)]}é{sentence(source, 5)}"
    texts[30] = texts[12]
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts), block_bytes=block_bytes).collect()}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    for i, text in texts.items():
        data = (text or "").encode()
        gone = [any(first[data[p : p + 50]] < i for p in range(max(0, x - 49), min(x, len(data) - 50) + 1)) for x in range(len(data))]
        spans = sum(g and not (x and gone[x - 1]) for x, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), sum(gone), spans)
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone) if not g)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_with_one_id_spread_over_blocks(spark, doc_id):
    source = random.Random(9)
    placed, blocks = in_blocks(documents(spark, [(doc_id, sentence(source, 20)) for _ in range(400)]), 9900)
    sizes = [r["count"] for r in placed.groupBy("block").count().collect()]
    assert len(sizes) == blocks > 2 and max(sizes) < 200


def test_anchors_do_not_depend_on_pieces(monkeypatch):
    random_bytes = np.random.default_rng(3).integers(97, 123, 400).astype(np.uint8)
    for size in range(0, 400):
        data, offsets = random_bytes[:size], np.array([0, size // 3, size])
        whole = repeat_removal.anchors(data, offsets)
        with monkeypatch.context() as patch:
            patch.setattr(repeat_removal, "_PIECE", 64)
            pieces = repeat_removal.anchors(data, offsets)
        assert all(np.array_equal(a, b) for a, b in zip(whole, pieces))


def components(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = words_of(text)
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    least = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_match_brute_force(spark):
    source = random.Random(9)
    texts = dict(ODD_TEXTS)
    base = sentence(source, 120).split()
    for i in range(20, 60):  # one large group of near copies, some of them too far from all others
        copy = list(base)
        for _ in range(source.randint(0, 9)):
            copy[source.randrange(120)] = f"new{source.random()}"
        texts[i] = " ".join(copy)
    texts |= {61: sentence(source, 50), 62: "one", 63: texts[20].upper()}
    got = near_duplicates(documents(spark, texts), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == components(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_overlaps_survive_replaced_words(spark):
    source = random.Random(2)
    items = {1: sentence(source, 30), 2: "too short", 3: None, 4: ""}
    changed = items[1].split()
    for i in (6, 13, 20):
        changed[i] = "other"
    texts = ODD_TEXTS | {20: f"{sentence(source, 40)} {' '.join(changed)} {sentence(source, 9)}", 21: sentence(source, 200), 22: "too short"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(20, 1, 40, 30, 27), (22, 2, 0, 2, 2)]
    assert {r.doc_id for r in without_benchmark(documents(spark, texts), benchmark).collect()} == set(texts) - {20, 22}
    assert benchmark_overlaps(documents(spark, texts), benchmark.where("false")).count() == 0


def test_longest_stretch_matches_brute_force():
    source = random.Random(12)
    for _ in range(600):
        size, least = source.randint(1, 40), source.randint(1, 9)
        same = [source.random() < source.choice([0.6, 0.8, 0.9]) for _ in range(size)]
        stretches = [(b - a, sum(same[a:b])) for a in range(size) for b in range(a + 1, size + 1) if same[a] and same[b - 1]]
        want = max((length for length, agree in stretches if agree >= least and 100 * agree >= 80 * length), default=0)
        start, end, agree = longest_stretch(np.array(same), 80, least)
        assert end - start == want and agree == sum(same[start:end])
        assert not want or (agree >= least and 100 * agree >= 80 * want and same[start] and same[end - 1])


def test_every_stretch_that_counts_holds_a_seed():
    """Extends all patterns without a seed word by word; none may reach 8 agreeing words at 80 percent.

    Patterns with equal last words and as many agreeing ones (up to 8) differ in their score
    only, so the best is kept. A pattern that lost 500 does better to begin anew.
    """
    span = max(mask[-1] for mask in MASKS) + 1
    hits = [sum(1 << (mask[-1] - place) for place in mask) for mask in MASKS]
    best = {(0, 0): 0}
    ahead = dict(best)
    while ahead:
        longer = {}
        for (last, agree), score in ahead.items():
            for same in (0, 1):
                pattern = (last << 1 | same) & ((1 << span) - 1)
                state, total = (pattern & ((1 << (span - 1)) - 1), min(8, agree + same)), score + (20 if same else -80)
                if any(pattern & hit == hit for hit in hits) or total < -500:
                    continue
                assert state[1] < 8 or total < 0
                if total > best.get(state, -501):
                    best[state] = longer[state] = total
        ahead = longer


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 7])
def test_short_items_match_whole(spark, size):
    item = sentence(random.Random(size), size)
    benchmark = spark.createDataFrame([(1, item), (2, f"{item} more")], "item_id long, text string")
    texts = {5: f"a b {item.upper()} c {item}", 6: f"x {item[1:]}", 7: item[:-1]}
    assert [tuple(r) for r in benchmark_overlaps(documents(spark, texts), benchmark).collect()] == [(5, 1, 2, size, size)]


@pytest.mark.parametrize(("size", "replaced"), [(15, (4, 9)), (16, (7, 8)), (15, (3, 7, 11))])
def test_overlap_between_replaced_words(spark, size, replaced):
    item = sentence(random.Random(size), size).split()
    copy = ["other" if i in replaced else word for i, word in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = benchmark_overlaps(documents(spark, {5: f"a b c {' '.join(copy)} d"}), benchmark).collect()
    assert [tuple(r) for r in found] == [(5, 1, 3, size, size - len(replaced))]


def test_licenses_by_canonical_text(spark):
    texts = ODD_TEXTS | {
        20: "Copyright (c) 2020 Some One\n\n" + MIT.upper().replace("SUBLICENSE", "sub-licence"),
        21: "Some prose.\nlicensed under the apache LICENCE, version 2.0\nMore prose.",
        22: "Licensed under the Apache License, Version 2.0, as changed.",
    }
    found = {(r.doc_id, r.license_id, r.whole_text, r.n_lines) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {(20, "MIT", True, 0), (21, "Apache-2.0", False, 1)}


def test_full_licenses_titles_and_file_headers(spark):
    full = {name: text for name, text in reversed(KNOWN_LICENSES) if len(text) > 5000}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(full)
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os"""
    gnu = """/* Copyright (C) 2001 Some One
 *
 * This program is free software; you can redistribute it and/or modify it
 * under the terms of the GNU General Public License as published by the Free
 * Software Foundation; either version 2 of the License, or (at your option)
 * any later version.
 */
int x;"""
    texts = {
        1: f"MIT License\n\nCopyright (c) 2020 Some One\n\n{MIT}\n",
        2: f"The MIT License (MIT)\r\n\r\nCopyright (c) 2020 Some One\r\n\r\n{MIT}",
        3: f"BSD 2-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n{BSD_2.replace('1. ', '* ').replace('2. ', '* ')}",
        4: apache,
        5: gnu,
    } | dict(enumerate(full.values(), 10))
    found = {(r.doc_id, r.license_id, r.whole_text) for r in scan_licenses(documents(spark, texts)).collect()}
    want = {(1, "MIT", True), (2, "MIT", True), (3, "BSD-2-Clause", True), (4, "Apache-2.0", False), (5, "GPL-2.0", False)}
    whole = {(i, name, True) for i, name in enumerate(full, 10)}
    assert want | whole == {f for f in found if f[0] < 10 or f[2]}


@pytest.mark.parametrize("row_block", [8192, 3])
def test_top_k_matches_full_search(spark, monkeypatch, row_block):
    monkeypatch.setattr(topk_search, "ROW_BLOCK", row_block)
    random_vectors = np.random.default_rng(1).standard_normal((60, 9))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random_vectors)]
    rows += [(60, rows[7][1]), (61, rows[7][1]), (7, rows[7][1]), (62, None), (63, [1.0, None]), (64, [float("nan")]), (None, [1.0]), (65, [float("inf")])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, score int")
    usable = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows[:63] if v is not None}
    got = top_k(vectors, F.col("vec_id") % 7 == 0, k=5).collect()
    want = []
    for q in (i for i in usable if i % 7 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_k(vectors.where("vec_id < 2"), F.col("vec_id") == 0).count() == 1
    assert top_k(vectors.where("false"), F.col("vec_id") == 0).count() == 0


def test_maximal_segments_match_their_definition():
    source = random.Random(4)

    def split(scores, low, high):  # the best segment, then the same on both sides of it
        best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, a, b = best
        return [*split(scores, low, a), (a, b, total), *split(scores, b, high)]

    for _ in range(200):
        scores = [source.choice([-3.25, -1.5, 1.125, 2.0625, 4.03125]) + source.randint(0, 1 << 30) / 2**40 for _ in range(12)]
        assert maximal_segments(np.array(scores)) == split(scores, 0, 12)  # sums of these scores are exact


def test_toxicity_on_held_out_texts(spark):
    source = random.Random(6)
    texts, labels = dict(ODD_TEXTS), []
    for i in range(100, 500):
        toxic = i % 4 == 0
        words = sentence(source, 60).split()
        if toxic:  # made-up insults
            for _ in range(3):
                words.insert(source.randrange(60), source.choice(["gnarfle!", "Blorted,", "snivvit"]))
        texts[i] = " ".join(words)
        labels.append((i, int(toxic)))
    model = fit_toxicity(documents(spark, texts), spark.createDataFrame([*labels, (None, 1), (101, None)], "doc_id long, toxic int"), F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, texts), model).collect()}
    assert set(scores) == set(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == bool(y) for i, y in labels if i % 3 == 1)
    assert scores[1] < 0.5 and scores[2] < 0.5


def test_languages_and_code_switching(spark):
    source = random.Random(8)
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, sentence(source, 50, alphabets[lang]), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100, None, "aa"), (101, "", "aa"), (102, "123 !?", "bb"), (103, sentence(source, 60, "abcde") + " " + sentence(source, 30, "vwxyz"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs, F.col("doc_id") < 40)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i < 60)
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert found[103].lang_pred == "aa" and abs(found[103].lang_shares["bb"] - 1 / 3) < 0.05
    unlearned = identify_languages(docs, fit_languages(docs, F.lit(False))).collect()
    assert {r.lang_pred for r in unlearned} == {"und"}


def test_language_model_counts_and_likelihood(spark):
    source = random.Random(12)
    texts = dict(ODD_TEXTS)
    for i in range(20, 140):  # two vocabularies, so the words before tell about the next
        vocabulary = [f"{'pq'[i % 2]}{n}" for n in range(40)]
        texts[i] = " ".join(source.choices(vocabulary, k=80))
    got = {r.doc_id: r for r in score_documents(documents(spark, texts), F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*words_of(t), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert got[i].base_score == pytest.approx(base)
    held_out = [i for i in range(20, 140) if i % 5 == 1]
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_language_model_knows_words_of_one_class(spark):
    """Each word is followed by its partner; all end alike, so only vectors of their own tell them apart."""
    source = random.Random(13)
    pairs = [f"a{i}ing b{i}ing" for i in range(150)]
    texts = {i: " ".join(source.choices(pairs, k=200)) for i in range(300)}
    got = score_documents(documents(spark, texts), F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1").collect()
    assert sum(r.score for r in got) > 0.8 * sum(r.base_score for r in got)


def test_probabilities_sum_to_one():
    """Over all outputs, each of them split among the rows of its class."""
    first = np.arange(CLASSES + 1) * 3
    model = new_model(np.full(OUTPUTS, 1 / OUTPUTS), word_bias=np.linspace(-1, 1, 3 * CLASSES, dtype=np.float32))
    frequent, rows = np.arange(OUTPUTS - CLASSES), np.arange(3 * CLASSES)
    words = np.concatenate([frequent, OUTPUTS - CLASSES + rows // 3])
    before = np.repeat(contexts(np.array([3, 400, 7]), np.array([0, 3]))[:, 2:], len(words), axis=1)
    tokens = Tokens(words, np.concatenate([np.full(len(frequent), 3 * CLASSES), rows]), before)
    assert np.exp(log_probabilities(model, tokens, first)).sum() == pytest.approx(1, abs=1e-4)


def test_growth_stays_finite_and_sums_are_those_of_each_row():
    scores = np.array([[0, 1, 2], [500, 499, 0], [-500, -501, -900]], np.float32)
    grown, total = growth(scores.copy())
    exact = np.exp(scores.astype(float) - scores.max(axis=1, keepdims=True))
    assert grown / total[:, None] == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=1e-6)
    used, sums = sum_rows(np.array([7, 2, 7], np.int16), np.array([[1.0, 2, 3], [10, 20, 30]]))
    assert used.tolist() == [2, 7] and sums.tolist() == [[2, 20], [4, 40]]


def test_empty_tables(spark):
    none = documents(spark, {1: "x"}).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        count_tokens(none, TOKENIZER),
        decode_documents(encode_documents(none, TOKENIZER), TOKENIZER),
        encode_and_decode(none, TOKENIZER),
        remove_repeats(none),
        near_duplicates(none),
        scan_licenses(none),
        score_toxicity(none, fit_toxicity(none, labels, F.lit(True))),
        identify_languages(none, fit_languages(none.withColumn("lang", F.lit("aa")), F.lit(True))),
        score_documents(none, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


