"""Corpus operators against brute-force versions on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import (
    class_model,
    components,
    decontamination,
    fingerprints,
    languages,
    licenses,
    lines,
    near_copies,
    packing,
    quality,
    repeated_passages,
)

SCHEMA = "doc_id long, text string, score string"


def made_up_texts() -> list[tuple]:
    """Invented texts: copies, edits, shared passages, and odd rows such as null, empty and very long ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "the", "or", "is", "él", "un"]) for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() + rng.choice(["", "", ".\n"]) for _ in range(rng.randint(1, 90))) for _ in range(40)]
    texts += texts[:6] + [t.replace("an", "AN", 1) for t in texts[6:10]] + [texts[11] + " " + texts[12]]
    texts += [None, None, "", " \n\t ", "one", "x " * 6000, texts[3]]
    # A column named like one of the results must not get in the way.
    return [(i, t, "other") for i, t in enumerate(texts)] + [(3, texts[3], "other"), (4, "different text, same id", None), (None, texts[5], None)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def distance(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 41 + 30
    assert len({found[i] for i in range(41)}) == len({found[i] for i in range(100, 130)}) == 1


def test_near_copies_are_linked_exactly(docs, rows, empty):
    found = near_copies.near_copies(docs, max_bits=4).collect()
    assert len(found) == len(rows)
    prints = sorted({int(r.fingerprint, 16) for r in found})
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    least: dict[int, int] = {}
    for r in found:
        if r.doc_id is not None:
            g = group[int(r.fingerprint, 16)]
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    assert all(r.component_id == least.get(group[int(r.fingerprint, 16)]) for r in found)
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert near_copies.near_copies(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(rng.choice(["river", "stone", "cloud", "grass", "lamp", "door"]) + str(rng.randint(1, 99)) for _ in range(80)) for _ in range(3))
    texts = [(1, a, "x"), (1, a, "x"), (2, b, "x"), (2, a, "x"), (3, b, "x"), (None, c, "x"), (None, c, "x"), (None, a, "x")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(texts, SCHEMA).repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([texts[0], texts[2], texts[5]], key=str)


@pytest.mark.parametrize("operator", [near_copies.keep_one_of_each, near_copies.near_copies])
def test_variants_are_never_gathered_on_the_driver(docs, monkeypatch, capsys, operator):
    def explained(df, what, store=near_copies.stored):
        df.explain()
        return store(df, what)

    for module in (near_copies, components):
        monkeypatch.setattr(module, "stored", explained)
    operator(docs)
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    joins = [p for p in plans if "explode" in p and "Join" in p]
    assert len(joins) == 2
    assert not any("Broadcast" in p for p in joins)


def test_half_replaced_texts(docs, rows, empty):
    found = fingerprints.edit_stability(docs).collect()
    order = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    wanted = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        wanted.append((str(i), len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(wanted)
    assert fingerprints.edit_stability(empty).count() == 0


def test_fingerprint_search_finds_all_within_radius(docs):
    prints = fingerprints.fingerprints(docs)
    known = sorted({r.fingerprint for r in prints.collect()})
    wanted = {(a, b) for a in known for b in known if a != b and (int(a, 16) ^ int(b, 16)).bit_count() <= 20}
    assert {(r.query, r.match) for r in fingerprints.search(prints, prints, 20).collect()} == wanted


def test_repeated_passages_go(docs, rows, empty):
    least: dict[tuple, int] = {}
    for i, text, _ in rows:
        w = split(text)
        for k in range(len(w) - 12):
            if i is not None:
                least[tuple(w[k : k + 13])] = min(least.get(tuple(w[k : k + 13]), i), i)
    wanted = []
    for i, text, _ in rows:
        w = split(text)
        gone = {k + j for k in range(len(w) - 12) if i is not None and least[tuple(w[k : k + 13])] < i for j in range(13)}
        wanted.append((str(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = repeated_passages.without_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == sorted(wanted)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_reordered_test_items_are_found(spark, empty):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    turned = "Zeta eta theta iota kappa lambda mu! Alpha, beta gamma delta epsilon."
    texts = spark.createDataFrame([(1, f"so {turned}", ""), (2, item[:30], ""), (3, None, ""), (4, "clean", "")], SCHEMA)
    tests = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "clean")], "item_id int, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in decontamination.benchmark_leaks(texts, tests).collect()] == [(1, 9, 1.0), (4, 7, 1.0)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(texts, tests).collect()) == [2, 3]
    assert decontamination.benchmark_leaks(empty, tests).count() == 0


def tiled(text: list[str], item: list[str], least: int) -> int:
    """Greedy string tiling over all pairs of places."""
    free, marked = [[True] * len(text), [True] * len(item)], 0
    while True:
        best = (0, 0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and free[0][a + n] and free[1][b + n] and text[a + n] == item[b + n]:
                    n += 1
                best = max(best, (n, b - a, -a, b))
        n, _, a, b = best
        if n < least:
            return marked
        for side, start in zip(free, (-a, b), strict=True):
            side[start : start + n] = [False] * n
        marked += n


def test_leaks_equal_greedy_tiling_of_all_pairs():
    rng = random.Random(6)
    text = lambda n: [rng.choice("abc") for _ in range(n)]
    items, texts = [text(rng.randint(1, 14)) for _ in range(25)], [text(rng.randint(0, 40)) for _ in range(25)]
    known = decontamination.Items(pa.array(range(25)), pa.array(map(" ".join, items)), 3)
    found = decontamination.leaks(pa.array(map(" ".join, texts)), known, 0.8)
    wanted = [(i, k, tiled(t, item, min(3, len(item)))) for i, t in enumerate(texts) for k, item in enumerate(items)]
    assert sorted(found) == [w for w in wanted if w[2] >= 0.8 * len(items[w[1]])]


def test_short_items_and_repeated_words():
    items = decontamination.Items(pa.array([1, 2, 3]), pa.array(["who wrote hamlet", "so " * 300, ""]), 5)
    texts = pa.array(["Quiz: who wrote Hamlet?", "hamlet wrote who", "so " * 1_000_000, None])
    assert sorted(decontamination.leaks(texts, items, 0.8)) == [(0, 0, 3), (2, 1, 300)]


def test_common_license_notices(spark):
    wanted = {
        "This work is CC BY 4.0.": ["cc-by"],
        "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
        "Creative Commons Attribution license": ["cc-by"],
        "released under the BSD license": ["bsd"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "Under the MIT license, or the GNU Lesser General Public License": ["mit", "lgpl"],
        "Apache License, Version 2.0": ["apache-2"],
        "a licence to print money": [],
    }
    texts = spark.createDataFrame([(i, t, "") for i, t in enumerate(wanted)], SCHEMA)
    found = {r.doc_id: [n.label for n in r.notices] for r in licenses.license_notices(texts).collect()}
    assert [found[i] for i in range(len(wanted))] == list(wanted.values())


def test_license_expressions():
    assert licenses.parse_expression(" (MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND MPL-2.0") == (["mit", "gpl-2.0", "mpl-2.0"], 0.7)
    assert all(licenses.parse_expression(bad) is None for bad in ("", "MIT OR", "(MIT", "MIT)", "MIT GPL"))


def test_license_tags_with_more_on_their_line(spark):
    tag = "SPDX-License-Identifier"
    wanted = {
        f"<!-- {tag}: MIT -->": ["mit"],
        f"# {tag}: MIT Copyright 2020": ["mit"],
        f"It says {tag}: MIT.": ["mit"],
        f"/* {tag}: (MIT OR GPL-2.0+) AND */ int x;": ["gpl-2.0+", "mit"],
        f'{tag} = "MIT" OR "ISC", and more': ["isc", "mit"],
        f"{tag} MIT\nnext line": ["mit"],
        f"The {tag} tag names a license.": [],
        f"{tag}: -->": [],
    }
    texts = spark.createDataFrame([(i, t, "") for i, t in enumerate(wanted)], SCHEMA)
    found = {r.doc_id: [n.label for n in r.notices] for r in licenses.license_notices(texts).collect()}
    assert [found[i] for i in range(len(wanted))] == list(wanted.values())


def test_license_notices_do_not_cross_texts(spark, empty):
    texts = spark.createDataFrame([(1, "Under the\nMIT-License", ""), (2, "cc by", ""), (3, "nc", ""), (4, None, "")], SCHEMA)
    found = {r.doc_id: (r.n_words, [n.label for n in r.notices]) for r in licenses.license_notices(texts).collect()}
    assert found == {1: (4, ["mit"]), 2: (2, []), 3: (1, []), 4: (0, [])}
    assert licenses.license_notices(empty).count() == 0


def test_languages_and_mixed_spans(spark, empty):
    english, spanish = "the weather and the other thing with that ", "el tiempo que los niños hacen una cosa del año "
    known = spark.createDataFrame([(english * 5, "en"), (spanish * 5, "es"), (None, "en"), ("x", None)], "text string, lang string")
    model = languages.learn_languages(known)
    texts = spark.createDataFrame([(1, english * 3 + spanish * 2, ""), (2, None, ""), (3, "12 — ...", ""), (4, spanish, "")], SCHEMA)
    found = {r.doc_id: r for r in languages.identify_languages(texts, model).collect()}
    assert [(s.start, s.end, s.lang) for s in found[1].spans] == [(0, 24, "en"), (24, 44, "es")]
    assert (found[2].lang_pred, found[3].lang_pred, found[4].lang_pred) == ("und", "und", "es")
    assert languages.identify_languages(texts, languages.learn_languages(known.limit(0))).count() == 4
    assert languages.identify_languages(empty, model).count() == 0


def test_edit_distance_and_close_lines(spark):
    rng = random.Random(2)
    pool = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(5, 11))) for _ in range(90)} | {"p" * n for n in (6, 7, 8, 9, 16, 18)})
    pairs = [(a, b) for i, a in enumerate(pool) for b in pool[:i]]
    close = {p for p in pairs if distance(*p) <= 2}
    frame = spark.createDataFrame(pairs, "a string, b string")
    assert {(r.a, r.b) for r in frame.filter(lines.within_edits(F.col("a"), F.col("b"), 2)).collect()} == close
    table = lines._lines(spark.createDataFrame([(i, i, t) for i, t in enumerate(pool)], "row long, id long, text string"))
    key = {r.line: r.key for r in table.collect()}
    assert {frozenset((r.a, r.b)) for r in lines.close_lines(table, 2).collect()} == {frozenset((key[a], key[b])) for a, b in close}


def test_known_lines_go(spark, empty):
    first, near = "a line that is long enough to count", "a line that is long enough to c0unt"
    texts = [(1, f"{first}\nshort\nshort", ""), (2, f"{near}\nsomething that is new in this text", ""), (3, None, ""), (4, first, "")]
    found = {r.doc_id: r.text for r in lines.without_known_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert found == {1: texts[0][1], 2: "something that is new in this text", 3: None, 4: ""}
    assert lines.without_known_lines(empty).count() == 0


def test_lines_with_other_numbers_stay(spark):
    texts = [(1, "The order total was 1370 euros.", ""), (2, "The order total was 1250 euros.", ""), (3, "The order total is 1370 euros.", "")]
    texts += [(4, "The order total was 1371 euros.", "")]
    found = {r.doc_id: r.text for r in lines.without_known_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert found == {1: texts[0][1], 2: texts[1][1], 3: "", 4: texts[3][1]}


def test_packing_is_gapless_and_near_its_bound(spark):
    rng = random.Random(4)
    sizes = [rng.choice([rng.randint(1, 100), rng.randint(30, 70)]) for _ in range(3000)]
    found = packing.pack(spark.createDataFrame(list(enumerate(sizes)), "id long, length long"), capacity=100, part_pieces=500).collect()
    assert sorted(r.id for r in found) == list(range(3000))
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    together = packing.best_fit_decreasing(np.array(sizes), 100)[0].max() + 1
    assert packing.lower_bound(np.array(sizes), 100) <= len(sequences) <= 1.03 * together


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_word_by_word_ids_equal_whole_text_ids(rows):
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    texts = [t or "" for _, t, _ in rows] + ["It's 'tis <|endoftext|>x a..b, ΣΑΣ. ÉTÉ. İx, \x1c\x85 中文。字, don't."]
    texts += ["e\u0301te\u0301. \u212bngstro\u0308m Straße, ǅ ª", "\0 a\0b \0.", "..", ".", "a.,", " , "]
    ids, first = encoder.encode(texts)
    for text, a, b in zip(texts, first, first[1:], strict=False):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packed_sequences_hold_the_documents_tokens(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    found = packing.packed_documents(docs, path).collect()
    sequences: dict[int, bytes] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        before = sequences.get(r.sequence_id, b"")
        assert (len(before), len(r.ids)) == (4 * r.offset, 4 * r.length)
        sequences[r.sequence_id] = before + r.ids
    assert max(map(len, sequences.values())) <= 4 * packing.CAPACITY
    whole = packing.Encoder(path).tokenizer
    wanted = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4").tobytes() for _, t, _ in rows]
    cut = [w[at : at + 4 * packing.CAPACITY] for w in wanted for at in range(0, len(w), 4 * packing.CAPACITY)]
    assert sorted(bytes(r.ids) for r in found) == sorted(cut)


def test_quality_on_held_out_texts():
    rng = random.Random(3)
    good = lambda: "\n".join(" ".join(rng.choice(["the", "river", "runs", "over", "old", "stones"]) for _ in range(12)) + "." for _ in range(4))
    texts = [good() if i % 2 else good().upper().replace(" ", "!! ") for i in range(120)]
    labels = np.arange(120) % 2
    model = quality.fit(pa.array(texts[:80]), labels[:80])
    assert ((quality.score_texts(pa.array(texts[80:]), model) >= 0.3) == labels[80:]).all()


def test_quality_of_odd_rows(docs, rows, empty):
    labels = docs.sparkSession.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    scores = [r.score for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert quality.good_documents(docs, model).columns == docs.columns
    assert quality.score_quality(empty, quality.learn_quality(empty, labels)).count() == 0


def test_base_scores_and_held_out_gain(docs, rows, empty):
    training = docs.filter("doc_id % 3 != 0")
    counts: Counter = Counter()
    for i, text, _ in rows:
        if i is not None and i % 3:
            counts.update([*re.sub("[A-Z]+", lambda m: m[0].lower(), " ".join(split(text))).split(), None])
    n, v = sum(counts.values()), len(counts)
    wanted = []
    for i, text, _ in rows:
        tokens = [*re.sub("[A-Z]+", lambda m: m[0].lower(), " ".join(split(text))).split(), None]
        wanted.append((str(i), len(tokens), sum(counts[t] > 0 for t in tokens), round(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), 4)))
    found = class_model.class_model_scores(docs, training).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == sorted(wanted)
    held_out = [r for r in found if r.doc_id is not None and r.doc_id % 3 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert class_model.class_model_scores(empty, empty).count() == 0
