"""License notices against a plain alignment without index and band, and texts that name other licenses."""

from __future__ import annotations

import random
import re

import pytest

from ledgerstar.llm import licenses

SCHEMA = "doc_id long, text string, license string, matched int"


def words_of(text: str) -> list[str]:
    return re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text.lower())


def best_alignment(notice: list[str], text: list[str]) -> tuple[int, int, int]:
    """Matched words, first and end word of the best alignment: 4 for a match, -1 for a missing or additional word."""
    row = [(0, 0, 0)] * (len(text) + 1)
    best, best_end = (0, 0, 0), 0
    for word in notice:
        last, row = row, [(0, 0, 0)]
        for t, other in enumerate(text):
            cells = [(last[t + 1][0] - 1, *last[t + 1][1:]), (row[t][0] - 1, *row[t][1:])]
            if word == other:
                score, matched, first = max(last[t], (0, 0, t))
                cells.append((score + 4, matched + 1, first))
            cell = max(cells)
            row.append(cell if cell[0] >= 0 else (0, 0, 0))
            if row[-1] > best or row[-1] == best and t + 1 < best_end:
                best, best_end = row[-1], t + 1
    return best[1], best[2], best_end


def passages(notice: list[str], telling: list[list[str]], text: list[str], offset: int = 0) -> list[tuple[int, int, int]]:
    """The best passage and those on both sides of it."""
    if 4 * len(text) < 3 * len(notice):
        return []
    matched, first, end = best_alignment(notice, text)
    if not matched:
        return []
    held = f" {' '.join(text[first:end])} "
    enough = 4 * matched >= 3 * len(notice) and end - first <= len(notice) + max(4, len(notice) // 4)
    found = [(matched, first + offset, end + offset)] if enough and all(f" {' '.join(p)} " in held for p in telling) else []
    return found + passages(notice, telling, text[:first], offset) + passages(notice, telling, text[end:], offset + end)


def plain_search(text: str | None) -> list[tuple]:
    found = []
    for name, notice in licenses.SHORT_NOTICES:
        words, telling = words_of(notice), [words_of(p) for p in re.findall(r"\[\[(.+?)\]\]", notice)]
        found += [(-m, len(words), (m, a, b), name) for m, a, b in passages(words, telling, words_of(text or ""))]
    taken = []
    for _, _, (matched, first, end), name in sorted(found):
        if all(end <= a or first >= b for _, a, b, _ in taken):
            taken.append((name, first, end, matched))
    return sorted(taken)


def made_up_texts() -> list[str | None]:
    """Invented filler with notices, some of whose words are missing, changed or added."""
    rng = random.Random(5)
    filler = ["river", "stone", "walks", "blue", "the", "license", "under", "é"]
    texts: list[str | None] = [None, "", " .\n "]
    for i in range(70):
        parts = rng.choices(filler, k=rng.randint(0, 25))
        for _ in range(rng.randint(1, 2)):
            for word in licenses.SHORT_NOTICES[(i + len(parts)) % len(licenses.SHORT_NOTICES)][1].split():
                parts += {0: [], 1: ["stone"], 2: [word, "river"]}.get(rng.randrange(25), [word])
            parts += rng.choices(filler, k=rng.randint(8, 20))
        texts.append(" ".join(parts))
    return texts + texts[5:9]


def test_equals_plain_alignment(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got: dict[int, list] = {}
    for r in licenses.find_notices(docs, licenses.SHORT_NOTICES).collect():
        got.setdefault(r["doc_id"], []).append((r["license"], r["first_word"], r["end_word"], r["matched"]))
    assert len(got) > 50
    assert {i: sorted(rows) for i, rows in got.items()} == {i: rows for i, t in enumerate(texts) if (rows := plain_search(t))}


@pytest.mark.parametrize(("text", "expected"), [
    ("Released under the Zlib License.", []),
    ("The film was released under the new driving license", []),
    ("Creative Commons Attribution 3.0 International License", []),
    ("Licensed under the Apache License, Version 1.1.", ["Apache"]),
    ("This work is licensed under the GNU General Public License, version 1.", ["GPL"]),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("Released under the GNU Affero General Public License", ["AGPL"]),
    ("Released under the MIT License. Released under the MIT License. Released under the BSD License.", ["BSD", "MIT", "MIT"]),
])
def test_right_license_or_none(spark, text, expected):
    got = licenses.find_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted(r["license"] for r in got) == expected


def test_other_title_is_another_license(spark):
    gpl = dict(licenses.known_notices())["GPL-3.0"].replace("[[", "").replace("]]", "")
    texts = [gpl, gpl.replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC", 1), "x " * 200_000 + gpl]
    got = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["first_word"]) for r in got if r["coverage"] == 1) == [(0, "GPL-3.0", 0), (2, "GPL-3.0", 200_000)]
    assert all(r["license"] != "GPL-3.0" or r["matched"] < 1000 for r in got if r["doc_id"] == 1)


def test_no_documents(spark):
    assert licenses.find_notices(spark.createDataFrame([], SCHEMA)).collect() == []
