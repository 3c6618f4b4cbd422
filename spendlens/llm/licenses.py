"""License scans: notice phrases and identifier tags in whole texts, and what they allow together.

One Aho-Corasick automaton finds all phrases of :data:`NOTICES` and the tag
``SPDX-License-Identifier`` in one pass over a text's words (A-Z lower-cased runs of
letters and digits). A tag's license expression, with ``and``, ``or``, ``with`` and parentheses, goes
as far on its line as it is well-formed; a comment's end or other text may follow.

The score tells how freely a text may be reused: 0 if it names no license, otherwise the
lowest freedom among its notices and tags. In an expression ``or`` takes the freer side and
``and`` the stricter one; ``with`` adds an exception to a license and so some freedom.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text as words

#: Phrases that every scan reports by themselves.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: All notice phrases and the label each stands for; one phrase may begin or hold another.
NOTICES = BASE_NOTICES | {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache",
    "bsd license": "bsd",
    "2 clause bsd": "bsd-2-clause",
    "3 clause bsd": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software": "isc",
    "boost software license": "bsl",
    "zlib license": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    "creative commons zero": "cc0",
    "cc by 2 0": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

#: How freely a license lets a text be reused, by the beginning of its name; the longest fitting one counts.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "public-domain": 1.0,
    "bsl": 1.0, "zlib": 1.0, "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "eupl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.6, "gfdl": 0.4, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "all-rights-reserved": 0.1,
}
UNKNOWN_FREEDOM = 0.5
EXCEPTION_BONUS = 0.1

_TAG = "spdx license identifier"
_TOKEN = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9])?\+?|[()]")
_AFTER_TAG = re.compile(r"[^\w(]*?[:=][^\w(-]*")
_GAP = re.compile(r"[\s\"'`]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(name: str) -> float:
    fitting = [k for k in FREEDOM if name == k or name.startswith(f"{k}-")]
    return FREEDOM[max(fitting, key=len)] if fitting else UNKNOWN_FREEDOM


def parse_expression(expression: str) -> tuple[list[str], float] | None:
    """The licenses that an expression names, in order, and its freedom; None if it is malformed.

    A shunting-yard parser: operators wait on a stack until one that binds less follows.
    """
    values: list[tuple[str, float]] = []
    waiting: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], min(1.0, left[1] + EXCEPTION_BONUS)))
        else:
            values.append(("", (max if operator == "or" else min)(left[1], right[1])))

    operand_next = True
    for token in _TOKEN.findall(expression):
        token = token.lower()
        if operand_next != (token == "(" or (token not in _BINDS and token != ")")):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand_next = True
        else:
            if not waiting or waiting[-1] != "with":
                names.append(token)
            values.append((token, freedom(token)))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return names, values[0][1]


def tagged_expression(line: str) -> str:
    """The longest well-formed expression that begins right after a tag, given the rest of the tag's line.

    Without a colon the tag may be part of a sentence, so all of the line has to be an expression.
    """
    opening = _AFTER_TAG.match(line)
    if not opening:
        return line
    start = at = end = opening.end()
    depth, operand_next = 0, True
    while found := _TOKEN.match(line, at):
        token = found[0].lower()
        depth += (token == "(") - (token == ")")
        if depth < 0 or operand_next != (token == "(" or (token not in _BINDS and token != ")")):
            break
        operand_next = token == "(" or token in _BINDS
        if not operand_next and not depth:
            end = found.end()
        at = _GAP.match(line, found.end()).end()
    return line[start:end]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, _TAG]:
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ")))
    found.make_automaton()
    return found


def _scan(part: words.Block, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str, str, float]]:
    """``(text, word, phrase, label, freedom)`` for every notice, and one row for each license of a tag."""
    data, ends = part.spaced()
    hits = [(end, *what) for end, what in automaton.iter(" " + data.tobytes().decode("latin-1"))]
    if not hits:
        return []
    # The haystack has one more space in front, so a phrase's last space stands one place later.
    last = np.searchsorted(ends, np.array([h[0] for h in hits]) - 1)
    found = []
    for word, (_, phrase, more) in zip(last.tolist(), hits, strict=True):
        start = word - more
        row = int(np.searchsorted(part.first, start, side="right")) - 1
        if word >= part.first[row + 1]:
            continue
        place = start - int(part.first[row])
        if phrase != _TAG:
            found.append((row, place, phrase, NOTICES[phrase], freedom(NOTICES[phrase])))
            continue
        rest = part.data[part.ends[word] : part.offsets[row + 1]]
        line = np.flatnonzero((rest == 10) | (rest == 13))
        parsed = parse_expression(tagged_expression(rest[: line[0] if len(line) else None].tobytes().decode(errors="replace")))
        found += [(row, place, phrase, name, parsed[1]) for name in (parsed[0] if parsed else [])]
    return _outermost(found)


def _outermost(found: list[tuple[int, int, str, str, float]]) -> list[tuple[int, int, str, str, float]]:
    """The notices in order, without those that lie within a longer one; base notices always stay."""
    kept, row, end = [], -1, 0
    for one in sorted(found, key=lambda f: (f[0], f[1], -len(f[2]), f[3])):
        until = one[1] + one[2].count(" ") + 1
        if one[0] != row or until > end or one[2] == _TAG:
            row, end = one[0], until
        elif one[2] not in BASE_NOTICES:
            continue
        kept.append(one)
    return kept


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, notices, score)`` for every row.

    ``notices`` lists the word position, phrase and license label of all notices and
    well-formed tags in order. Null texts have no words.
    """
    place = pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = words.block(part.column("text"), lower=True, separators=words.PUNCTUATION)
                notices, score = [[] for _ in range(found.rows)], [0.0] * found.rows
                for row, word, phrase, label, free in _scan(found, automaton):
                    score[row] = min(score[row], free) if notices[row] else free
                    notices[row].append({"word": word, "phrase": phrase, "label": label})
                columns = [part.column("id"), pa.array(found.counts()), pa.array(notices, pa.list_(place)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "notices", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ddl = f"id {kind}, n_words long, notices array<struct<word: long, phrase: string, label: string>>, score double"
    return rows.mapInArrow(of, ddl).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document, with the places of the base notices."""
    base = F.filter("notices", lambda n: n["phrase"].isin(*BASE_NOTICES))
    joined = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        "score",
    )
