"""Repeated runs, ranked search and token counts on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerstar.llm import lexical_search, repeated_runs, token_counts
from ledgerstar.llm.words import mix

SCHEMA = "doc_id long, text string, runs int, size string, n_tokens int"


def made_up_texts() -> list[str | None]:
    """Invented word salad with repeats inside texts, copies, odd white space, nulls and a long text."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(40)] + ["It's", "they'll", "é", "naïve—yes", "漢字", "x y", "3.14", "'re", "(a)"]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 70))) for _ in range(60)]
    for size in (1, 2, 3, 7, 20):
        part = rng.choices(words, k=size)
        texts.append(" ".join(["start", *part * 9, "end"]))
    texts += texts[:9] + [None, "", " \n\t ", "a", "same " * 40, "a  b \n\n c\t\td ", " ".join(rng.choices(words, k=5000)), "<|endoftext|> x <|endoftext|>"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns bear names that the operations use themselves.
    return spark.createDataFrame([(i * 7, t, 1, "x", 2) for i, t in enumerate(made_up_texts())], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def by_id(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by walking along every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_a_plain_search():
    rng = random.Random(2)
    for _ in range(150):
        texts = [[rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.choice([0, 1, 11, 12, 40, 150]))] for _ in range(rng.randint(1, 5))]
        bounds = np.cumsum([0, *map(len, texts)])
        codes = mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(5))
        got = [tuple(map(int, row)) for row in zip(*repeated_runs.find_runs_in(codes, bounds))]
        assert got == [(i, *run) for i, text in enumerate(texts) for run in plain_runs(text)]


def test_run_report(docs, by_id):
    got = {r["doc_id"]: r for r in repeated_runs.run_report(docs).collect()}
    assert got.keys() == by_id.keys()
    for doc, text in by_id.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(got[doc]) == (doc, len(runs), start, length, period, runs and 1000 * length // period or None,
                                   hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
    assert any(r["n_runs"] for r in got.values())
    assert repeated_runs.run_report(docs.limit(0)).count() == 0


def terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(texts: dict[int, str | None], items: dict[int, str | None], best: int) -> set[tuple[int, int, int, int]]:
    bags = {d: Counter(terms(t)) for d, t in texts.items()}
    documents, total = sum(1 for b in bags.values() if b), sum(b.total() for b in bags.values())
    holders = Counter(t for b in bags.values() for t in b)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, bag in bags.items():
            factor = 10 + 90 * bag.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * factor))
                        for t in set(terms(text)) if bag[t])
            scores.append((-score, doc))
        out |= {(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:best])}
    return out


def test_ranked_documents(spark, docs, by_id, monkeypatch):
    items = {n: f"W{n} w{n + 1}, w{2 * n} É é it's naïve" for n in range(12)} | {90: None, 91: "...", 92: "unheard", 93: "same same a"}
    table = spark.createDataFrame([(i, t, 5) for i, t in items.items()], "item_id long, text string, rank int")
    want = plain_ranking(by_id, items, 10)
    assert {tuple(r) for r in lexical_search.rank_documents(docs, table).collect()} == want
    # The same with few items a pass.
    monkeypatch.setattr(lexical_search, "PASS_ITEMS", 5)
    assert {tuple(r) for r in lexical_search.rank_documents(docs, table).collect()} == want
    assert lexical_search.rank_documents(docs.limit(0), table).count() == 0
    assert lexical_search.rank_documents(docs, table.limit(0)).count() == 0


def test_ranking_lists_copies_by_id(spark):
    # More equal texts than a result lists, in many tasks.
    rows = [(i, "red fox") for i in range(500, 0, -1)] + [(0, "blue fox"), (None, "red fox"), (7, "red fox")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(16)
    items = spark.createDataFrame([(1, "a red dog")], "item_id long, text string")
    assert [r["doc_id"] for r in lexical_search.rank_documents(docs, items).orderBy("rank").collect()] == list(range(1, 11))


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_counts_match_the_public_library(docs, by_id, tokenizer):
    from tokenizers import Tokenizer

    public = Tokenizer.from_str(tokenizer)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, tokenizer).collect()}
    assert got == {d: (len((t or "").encode()), len(public.encode(t or "", add_special_tokens=False).ids)) for d, t in by_id.items()}
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_token_counts_of_odd_texts(tokenizer, monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    # Invented texts that mix contractions, white space of all kinds and signs beyond ASCII; little is remembered between them.
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 500)
    monkeypatch.setattr(token_counts, "MOST_CHUNKS", 300)
    rng, public = random.Random(4), Tokenizer.from_str(tokenizer)
    signs = [*" \n\t'''srtvmldeAB19!?.é“”漢ا́  ​\x1c\x85", "'re", "'ll", "<|endoftext|>", "  ", " the"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 50))) for _ in range(4000)] + ["a" * 3000, "ab" * 999, " " * 500, "\n" * 50 + "x"]
    counter = token_counts.Counter(tokenizer)
    got = np.concatenate([counter(pa.array([t.encode() for t in texts[at:at + 200]])) for at in range(0, len(texts), 200)])
    assert got.tolist() == [len(e.ids) for e in public.encode_batch(texts, add_special_tokens=False)]


def test_scan_composes_maps():
    rng = np.random.default_rng(3)
    maps = np.where(rng.random((200, 1)) < 0.1, rng.integers(0, 3, (200, 1)), np.array([rng.permutation(3) for _ in range(200)]))
    got = token_counts.scan(maps)
    for start in range(3):
        state = start
        for i, step in enumerate(maps):
            state = step[state]
            assert got[i, start] == state
