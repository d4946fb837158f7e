"""Counts, scans, rules, scores, benchmark search, mixing and the pipeline."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm import corpus
from tillroll.llm import decontamination, licenses, mixing, quality_model, quality_rules, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_token_counts_equal_the_tokenizer(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    extra = ["  two  blanks ", "<s> not special </s>", "▁ 　 ﬁ 😀\x00", "aaaa" * 500]
    rows = corpus.documents() + [(900 + i, t, "en", "s", 1, None, None) for i, t in enumerate(extra)]
    got = token_counts.with_token_counts(corpus.frame(spark, rows), token_counts.read_vocabulary(path)).select("n_tokens").collect()
    encoded = SentencePieceProcessor(model_file=path).encode([r[1] or "" for r in rows])
    assert [r.n_tokens for r in got] == [len(x) for x in encoded]


# Made-up notices.
NOTICES = [
    ("Used UNDER the MIT-License. Apache License, Version 2.0", [("mit", 1), ("apache-2", 5)]),
    ("under the mit licenses", []),
    ("cc by nc cc-by-nc", [("cc-by-nc", 0), ("cc-by-nc", 3)]),
    (None, []),
    ("", []),
]


def test_license_notices(spark):
    rows = [(i, text, "en", "s", 1, None, None) for i, (text, _) in enumerate(NOTICES)]
    got = licenses.scan_licenses(corpus.frame(spark, rows)).orderBy("doc_id").collect()
    assert [[(f.label, f.word) for f in r.findings if f.standard] for r in got] == [found for _, found in NOTICES]


@pytest.mark.parametrize(
    "text,postfix,score",
    [
        ("MIT", ["mit"], 1.0),
        ("GPL-3.0 OR MIT AND AGPL-3.0", ["gpl-3.0", "mit", "agpl-3.0", "and", "or"], 0.3),
        ("(GPL-3.0 OR MIT) AND MPL-2.0", ["gpl-3.0", "mit", "or", "mpl-2.0", "and"], 0.6),
        ("GPL-2.0 WITH Classpath-exception-2.0 OR", ["gpl-2.0", "classpath-exception-2.0", "with"], 0.3),
        ("MIT licensed", ["mit"], 1.0),
        ("((", [], 0.0),
    ],
)
def test_license_expressions(text, postfix, score):
    assert licenses.to_postfix(text) == postfix
    assert licenses.evaluate(postfix)[0] == score


def test_quality_measures(spark):
    rows = corpus.documents()
    measured = quality_rules.apply_rules(quality_rules.with_quality_measures(corpus.frame(spark, rows))).collect()
    for row, got in zip(rows, measured, strict=True):
        text = row[1] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == want
        assert got.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got.base_failed and got.kept)


def test_quality_model_on_held_out_labels(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = quality_model.document_quality_scores(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    assert len(scored) > 50 and (scored.predicted == scored.quality).mean() > 0.95
    assert scored.score.between(0, 1).all()


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.uniform(-1, 1, (4000, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    model = quality_model.fit(rows[:3000], labels[:3000], n_pairs=3, rounds=200)
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    empty = quality_model.fit(np.zeros((0, 3)), np.zeros(0))
    assert empty.scores(rows[:2]).tolist() == [0.5, 0.5]


def test_benchmark_passages(spark):
    rows = corpus.documents()
    pieces = [PLAIN_WORD.findall(lower(rows[i][1])) for i in (2, 9, 44, 45)]
    items = [" - ".join(p[3:25]).upper() if i else " ".join(p[:14]) for i, p in enumerate(pieces)]
    items += ["word", "", None, "words that stand nowhere at all in any of these texts here", items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    windows = {}
    for number, item in enumerate(items):
        words = PLAIN_WORD.findall(lower(item))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(number))
    want = []
    for doc_id, text, *_ in rows:
        words, hit, found = PLAIN_WORD.findall(lower(text)), set(), set()
        for i in range(len(words)):
            for size in {len(w) for w in windows}:
                if i + size <= len(words) and (items_here := windows.get(tuple(words[i : i + size]))):
                    hit.update(range(i, i + size))
                    found |= items_here
        want.append((doc_id, len(words), len(hit), sorted(found)))
    got = decontamination.contamination(corpus.frame(spark, rows), benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got), key=repr) == sorted(want, key=repr)
    assert any(n for _, _, n, _ in want)


def _words_changed(text, every, start=4):
    return " ".join("changed" if i % every == start else word for i, word in enumerate(text.split()))


def test_passages_with_changed_words_are_near(spark):
    rng = random.Random(8)
    items = [" ".join(corpus.prose(rng, n).split()) for n in (12, 20, 40, 60)]
    texts = [f"{corpus.prose(rng, 30)} {_words_changed(item, 9)} {corpus.prose(rng, 30)}" for item in items]
    texts += [f"{corpus.prose(rng, 200)}" for _ in range(20)] + [" ".join(items[2].split()[::-1]), items[3]]
    docs = corpus.frame(spark, [(i, t, "en", "s", 1, None, None) for i, t in enumerate(texts)])
    found = decontamination.contamination(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    assert {r.doc_id: r.near_items for r in found if r.near_items} == {0: ["0"], 1: ["1"], 2: ["2"], 3: ["3"], 25: ["3"]}
    assert {r.doc_id for r in found if r.n_hit} == {25}


def test_raking_meets_all_targets(spark):
    rng = np.random.default_rng(3)
    cells = {(a, b): float(w) for (a, b), w in zip([(x, y) for x in "pqr" for y in "st"], rng.uniform(1, 50, 6), strict=True)}
    targets = {"kind": {"p": 0.5, "q": 0.3, "r": 0.2}, "place": {"s": 0.7, "t": 0.3}}
    table = spark.createDataFrame(list(cells.items()), "labels struct<kind: string, place: string>, weight double")
    wanted = {name: spark.createDataFrame(list(target.items()), "value string, wanted double") for name, target in targets.items()}
    factors = {tuple(r.labels): r.factor for r in mixing.rake(table, wanted, tolerance=1e-6).collect()}
    total = sum(cells[c] * factors[c] for c in cells)
    for side, target in enumerate(targets.values()):
        for label, share in target.items():
            assert sum(cells[c] * factors[c] for c in cells if c[side] == label) / total == pytest.approx(share, abs=1e-5)


def test_values_without_a_target_keep_their_share(spark):
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, "aabbbc")), (F.col("id") % 6 + 1).cast("int")).alias("lang"))
    drawn = mixing.mix(docs, {"lang": F.col("lang")}, F.lit(1), {"lang": {"a": 0.5, "b": 0.5}})
    counts = {r.lang: r["count"] for r in drawn.groupBy("row.lang").count().collect()}
    total = sum(counts.values())
    assert [counts[v] / total for v in "abc"] == pytest.approx([5 / 12, 5 / 12, 1 / 6], abs=0.02)


def test_mixture_draws_towards_targets(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    drawn = mixing.mix(docs, {"source": F.col("source")}, F.lit(1), {"source": {"rare": 0.5, "common": 0.5}})
    counts = {r.source: r["count"] for r in drawn.groupBy("row.source").count().collect()}
    assert counts["rare"] == 2000 and abs(counts["common"] - 2000) < 200


def test_rare_values_meet_their_targets(spark):
    source = F.when(F.col("id") % 200 == 0, "rare").otherwise("common")
    docs = spark.range(40000).select(F.col("id").alias("doc_id"), source.alias("source"))
    drawn = mixing.mix(docs, {"source": F.col("source")}, F.lit(1), {"source": {"rare": 0.2, "common": 0.8}})
    counts = {r.source: r["count"] for r in drawn.groupBy("row.source").count().collect()}
    assert counts["rare"] == 200 and abs(counts["common"] - 800) < 150


def test_many_small_sources_are_balanced(spark):
    # 120 sources of 140, 280 or 420 documents, two in seven of them German.
    row = F.explode(F.sequence(F.lit(1), (F.col("id") % 3 + 1) * 140)).alias("row")
    docs = spark.range(120).select(F.col("id").cast("string").alias("source"), row)
    docs = docs.select("source", F.when(F.col("row") % 7 < 2, "de").otherwise("en").alias("lang"), "row")
    drawn = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(1), {"lang": {"de": 0.5, "en": 0.5}}, evenness=1.0)
    rates = {tuple(r.labels): r.probability for r in drawn.select("labels", "probability").distinct().collect()}
    expected = {tuple(r)[:2]: r["count"] * rates[r.source, r.lang] for r in docs.groupBy("source", "lang").count().collect()}
    assert len(expected) == 240
    assert list(expected.values()) == pytest.approx([40.0] * 240, rel=1e-3)


@pytest.mark.parametrize("rows", [None, []])
def test_stages_keep_columns_and_clean_documents(spark, rows):
    root = data_dir("sf0.001")
    docs = corpus.frame(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, root)
        assert set(docs.columns) <= set(kept.columns), name
        if name != "mixing":
            assert kept.schema.names == docs.schema.names
            ids = {r.doc_id for r in kept.collect()}
            assert rows == [] or {1, 2, 9} <= ids, name
        else:
            kept.collect()


def test_every_stage_removes_what_it_is_for(spark):
    root = data_dir("sf0.1")
    stages = dict(corpus_pipeline.STAGES)
    rng = random.Random(6)
    good = [corpus.prose(rng, 150) for _ in range(6)]
    item = spark.read.parquet(f"{root}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first().text
    passage = "one line that repeats\nanother line that repeats\nthe last line that repeats"

    def kept(stage, texts):
        rows = [(i, text, "en", "s", len(text), None, None) for i, text in texts]
        return sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in stages[stage](spark, corpus.frame(spark, rows), root).collect())

    lines = [(0, f"{passage}\n{good[0]}"), (1, f"{good[1]}\n{passage}")]
    assert kept("line dedup", lines) == [lines[0], (1, good[1])]
    # A repeated row, a copy, a near copy and two copies without an id.
    copies = [(0, good[0]), (0, good[0]), (1, good[0]), (2, good[0] + " more"), (3, good[3]), (None, good[4]), (None, good[4])]
    assert kept("near dedup", copies) == [(-1, good[4]), (0, good[0]), (3, good[3])]
    benchmark = [(0, good[0]), (1, f"{good[1]} {item} {good[2]}"), (2, f"{good[1]} {_words_changed(item, 9)} {good[2]}")]
    assert kept("decontamination", benchmark) == [(0, good[0])]
    # Junk and good documents of the corpus, told apart by their labels.
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = stages["quality classifier"](spark, docs, root).join(labels, "doc_id").groupBy("quality").count().collect()
    there = {r.quality: r["count"] for r in docs.join(labels, "doc_id").groupBy("quality").count().collect()}
    shares = {r.quality: r["count"] / there[r.quality] for r in left}
    assert shares[1] > 0.98 and shares.get(0, 0) < 0.1
    mixed = stages["mixing"](spark, docs, root)
    share = {r.lang: r.words for r in mixed.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("words")).collect()}
    assert share["es"] / sum(share.values()) == pytest.approx(mixing.TARGETS["lang"]["es"], abs=0.02)
