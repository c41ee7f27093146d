"""Corpus operations on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerstar.llm import (
    byte_bpe, decontamination, jaccard_join, language_model, licenses, substring_dedup, token_files, toxicity,
    vector_search, web_archive,
)
from ledgerstar.llm.tables import compressed
from ledgerstar.llm.words import find_words
from ledgerstar.session import run_workspace


def made_up_texts() -> list[str | None]:
    """Invented word salad with copies, shared passages, odd white space, nulls and a long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [t + " tail" for t in texts[:10]] + texts[:8]
    texts += [texts[20] + "\n" + texts[21], f"  {texts[22]}\t \n{texts[23]} ", None, "", "  \n ", "One", "one two", "ONE two",
              "same " * 50, "a b é   x don't", " ".join(rng.choices(words, k=6000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns bear names that the operators use themselves.
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, leader string, words int").repartition(5)


@pytest.fixture(scope="module")
def by_id(docs):
    return {r["doc_id"]: (r["text"] or "") for r in docs.collect()}


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def shingles(text: str, size: int = 5) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


def test_repeated_passages(docs, by_id, nothing):
    seen, want = set(), {}
    for doc, text in sorted(by_id.items()):
        words = text.encode().split()
        runs = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {i + j for i, run in enumerate(runs) if run in seen for j in range(13)}
        seen |= set(runs)
        want[doc] = (len(words), len(gone), [w.decode() for i, w in enumerate(words) if i not in gone])
    got = substring_dedup.remove_repeated_passages(docs, carry=["leader"]).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], [w.decode() for w in (r["text"] or "").encode().split()]) for r in got} == want
    assert all((r["text"] or "") == by_id[r["doc_id"]] for r in got if not r["n_removed"])
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_similar_groups(docs, by_id, nothing):
    sets = {d: shingles(t) for d, t in by_id.items()}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    assert jaccard_join.similar_groups(nothing).count() == 0


def test_byte_pairs_match_the_public_library(docs, by_id, nothing):
    import tiktoken

    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert {r["doc_id"]: r["ids"] for r in got} == {d: public.encode_ordinary(t) for d, t in by_id.items()}
    assert all(bytes(r["decoded"]).decode() == by_id[r["doc_id"]] for r in got)
    long = b"ab" * 30_000 + b"a" * 999
    assert byte_bpe.BytePairs(ranks).encode([long])[0].tolist() == public._encode_single_piece(long)
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_token_files_round_trip(spark, docs, by_id, nothing):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    public, start = Tokenizer.from_str(text), 0
    path = run_workspace(spark, "test-ids")
    token_files.write_ids(token_files.tokenize(docs, text, 2), path)
    got = {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in token_files.read_ids(spark, path).collect()}
    for doc in sorted(by_id):
        ids = public.encode(by_id[doc], add_special_tokens=False).ids + [2]
        assert got[doc] == (start, b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert token_files.tokenize(nothing, text, 2).count() == 0


def test_single_words_match_the_public_library():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    public, coder, rng = Tokenizer.from_str(text), token_files.WordCoder(text), random.Random(5)
    # Made-up texts of letters, marks that join them, signs, digits, endings and special strings.
    parts = ["a", "B", "J", "T", "É", "ß", "×", "\u030c", "\u0301", "\u0338", "12", "½", "'", "'RE", "'s", ",", "<", "$$$", "Σ", "İ", "中",
             "<|endoftext|>", "<|ENDOFTEXT|>", "\x01", " ", "\n"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    found = coder.cut(find_words(pa.array([t.encode() for t in odd], pa.binary())))
    ids, sizes = coder.encode([found.data[a:b].tobytes() for a, b in zip(found.starts, found.ends)])
    ends = np.concatenate([[0], np.cumsum(sizes)])[found.bounds]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [public.encode(t, add_special_tokens=False).ids for t in odd]


def test_stored_token_ids_take_less_room_than_two_bytes_each(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    # A made-up text of words in random order.
    words = random.Random(6).choices(["river", "stone", "12", "lamp,", "green", "walk", "paper.", "cloud"], k=5000)
    row = token_files.tokenize(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), text, 2).first()
    assert len(row["ids"]) < 2 * len(words)


def test_groups_are_compared_from_their_texts(spark):
    # Made-up texts: the first two differ in one word of sixty.
    one = [f"w{i}" for i in range(60)]
    texts = {7: one, 3: [*one[:-1], "other"], 5: [f"v{i}" for i in range(60)]}
    rows = pa.RecordBatch.from_pydict({
        "leader": [1] * 3, "first": [0] * 3, "second": [0] * 3, "doc_id": list(texts),
        "text": [compressed(" ".join(t).encode()) for t in texts.values()]})
    classes = spark.sparkContext.broadcast(np.zeros(jaccard_join.COUNTERS, np.uint8))
    links = [b.to_pydict() for b in jaccard_join._compare(5, 75, classes)(iter([rows]))]
    assert links == [{"a": [3], "b": [7]}]


def bigram_score(tokens: list, words: Counter, pairs: Counter) -> float:
    """Log10 probability of a text by the definition of the model; None is a text's end."""
    mass, sums = sum(words.values()) + 0.1 * (len(words) + 1), []
    for prior in language_model.PRIORS:
        single = [(words[t] + 0.1) / mass for t in tokens]
        sums.append(sum(math.log10(s if prior == math.inf else (pairs[a, b] + prior * s) / (words[a] + prior))
                        for a, b, s in zip([None, *tokens], tokens, single)))
    return max(sums) + math.log10(sum(10 ** (s - max(sums)) for s in sums) / len(sums))


def test_language_model(docs, by_id, nothing):
    tokens = {d: [*t.encode().lower().split(), None] for d, t in by_id.items()}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in by_id}
    counts = Counter(t for d, ts in tokens.items() if not held[d] for t in ts)
    pairs = Counter(p for d, ts in tokens.items() if not held[d] for p in zip([None, *ts], ts))
    total = sum(counts.values())
    for r in language_model.score_texts(docs).collect():
        mine = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in mine)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(mine), sum(counts[t] > 0 for t in mine), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] == pytest.approx(bigram_score(mine, counts, pairs))
    assert language_model.score_texts(nothing).count() == 0


def test_language_model_counts_rare_pairs_in_large_corpora(spark):
    # Invented texts: pairs seen once must count beside 17 million other tokens.
    few = [(i, f"red{i % 7} fox{i % 5} runs home") for i in range(60)]
    many = spark.range(1000, 1400).selectExpr("id", "repeat('x ', 50000)")
    docs = spark.createDataFrame(few, "doc_id long, text string").union(many)
    learnt = [zlib.crc32(str(d).encode()) % 10 != 0 for d in range(1400)]
    pairs, words = Counter(), Counter()
    for d, text in few:
        tokens = [*text.split(), None]
        if learnt[d]:
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    long = sum(learnt[1000:])
    words.update({"x": 50_000 * long, None: long})
    pairs.update({(None, "x"): long, ("x", "x"): 49_999 * long, ("x", None): long})
    assert sum(words.values()) > 1 << 24
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs).where("doc_id < 1000").collect()}
    assert got == {d: pytest.approx(bigram_score([*text.split(), None], words, pairs)) for d, text in few}


def test_largest_products(spark):
    rng = random.Random(5)
    vectors = {i: [rng.randint(-9, 9) for _ in range(6)] for i in range(900)}
    vectors[901] = vectors[900] = vectors[0]
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in
           vector_search.largest_products(table, table.where("vec_id % 50 = 0")).collect()}
    want = {}
    for q in range(0, 901, 50):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scored[:5])}
    assert got == want
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [0.5, -0.001])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.whole_vectors(odd).collect()] == [(4, [128, -1])]


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/", "<p>é</p>"), (4, "x\r\ny", ""), (5, "u", "z" * 99)]
    path = run_workspace(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in web_archive.read_captures(spark, path).collect()}
    assert {p: (r["response"]["kind"], r["response"]["length"]) for p, r in got.items()} == {
        1: ("response", 9), 2: ("response", 0), 3: ("revisit", 9), 4: ("revisit", 0), 5: ("response", 99)}
    assert bytes(got[1]["response"]["payload"]).decode() == "<p>é</p>"
    assert got[3]["response"]["refers_to"] == got[1]["response"]["id"]
    assert all(r["request"]["id"] and r["metadata"]["id"] for r in got.values())


def test_license_notices(spark):
    rows = [(1, "some text\nreleased under  the MIT license! more"), (2, None), (3, "the license of the driver"),
            (4, "Licensed under the very Apache License, Version 2.0"), (5, "")]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["first_word"], r["end_word"]) for r in got) == [(1, "MIT", 2, 7), (4, "Apache-2.0", 0, 9)]


def test_license_notices_with_a_word_missing(spark):
    rows = [(1, "Released under MIT License"), (2, "Released under an MIT License"), (3, "Released by the press")]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["matched"]) for r in got) == [(1, "MIT", 4), (2, "MIT", 4)]


def test_license_notices_tell_neighbours_apart(spark):
    gnu = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
           "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
    notices = dict(licenses.known_notices())
    cases = [("GPL-2.0", gnu.format("program", "", "2")), ("GPL-3.0", gnu.format("program", "", "3")),
             ("LGPL-2.1", gnu.format("library", "Lesser ", "2.1")),
             ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
             ("CC-BY-4.0", "Licensed under CC BY 4.0"),
             ("BSD", "Released under the BSD License"),
             *((name, notices[name]) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0"))]
    docs = spark.createDataFrame([(i, f"before it {text} after it") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = sorted(licenses.find_notices(docs).collect())
    assert [(r["doc_id"], r["license"]) for r in got] == [(i, name) for i, (name, _) in enumerate(cases)]
    assert all(r["first_word"] == 2 for r in got) and all(r["coverage"] == 1 for r in got[6:])


def test_benchmark_items(spark, docs, by_id, nothing):
    items = [(n, by_id[3 * n]) for n in range(20, 40)] + [(99, None), (98, "too short")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    sets = {i: shingles(t) for i, t in items if t and len(t.split()) >= 5}
    want = {(d, i) for d, t in by_id.items() if len(t.split()) >= 5 for i, s in sets.items() if 100 * len(s & shingles(t)) >= 75 * len(s)}
    short = {i: f" {' '.join(t.lower().split())} " for i, t in items if t and 0 < len(t.split()) < 5}
    want |= {(d, i) for d, t in by_id.items() for i, s in short.items() if s in f" {' '.join(t.lower().split())} "}
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(docs, bench).collect()} == want
    assert decontamination.find_benchmark_items(nothing, bench).count() == 0
    assert decontamination.find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items(spark, nothing):
    rows = [(1, "River Stone walks home"), (2, "stone river"), (3, None), (4, "a river\tstone, a river stone"), (5, "river"), (6, "")]
    items = [(1, "river  stone"), (2, "RIVER"), (3, "home river"), (4, ""), (5, None), (6, "river stone walks home"), (7, "river stone")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    words = {i: f" {' '.join((t or '').lower().split())} " for i, t in rows}
    want = {(d, i, len(t.split())) for d, held in words.items() for i, t in items if t and f" {' '.join(t.lower().split())} " in held}
    assert sorted((r["doc_id"], r["item_id"], r["item_words"]) for r in got) == sorted(want)
    assert all(r["containment"] == 1 for r in got)
    assert decontamination.find_benchmark_items(nothing, bench).count() == 0


def test_corpus_drops_what_counts_as_toxic(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "river stone")], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    for chance, left in ((0.4, 0), (0.2, 1)):
        model = toxicity.Classifier(np.zeros(toxicity.BUCKETS, np.float32), math.log(chance / (1 - chance)))
        monkeypatch.setattr(corpus_pipeline, "fit", lambda *_, model=model: model)
        assert corpus_pipeline.drop_toxic(spark, docs, "").count() == left


def test_toxicity_knows_unseen_misspellings(spark):
    # Invented texts: "grumblefish" stands for an insult.
    rng = random.Random(1)
    plain = ["river", "stone", "window", "garden", "letter", "morning", "summer", "bridge", "paper", "winter"]
    rows = [(i, " ".join(rng.choices(plain, k=20) + ["grumblefish"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = [(1, "river stone garden grumblefish"), (2, "river stone garden grumblefissh"), (3, "river stone garden letter"), (4, None), (5, "")]
    got = {r["doc_id"]: r["score"] for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got[1] > 0.5 and got[2] > 0.5 and got[3] < 0.3 and got[4] == got[5]
    assert toxicity.keep_clean(table, model, 0.5).columns == table.columns


def test_similar_groups_tasks_have_one_python_worker(spark, monkeypatch):
    plans, write = [], jaccard_join.written

    def noted(df, label):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return write(df, label)

    monkeypatch.setattr(jaccard_join, "written", noted)
    jaccard_join.similar_groups(spark.createDataFrame([(1, "river stone"), (2, "river stone")], "doc_id long, text string"))
    # Joins and exchanges begin a new stage, or a new branch of the plan.
    stages = [stage for plan in plans for stage in re.split("Exchange|Join", plan)]
    assert max(len(re.findall(r"MapInArrow|EvalPython", stage)) for stage in stages) == 1
