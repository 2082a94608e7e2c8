import random
import re
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from haulspec.llm import automaton_lm
from haulspec.sources.sinks import new_run_dir


def plain_scores(texts, held_out):
    """The same model by definition, with dictionaries."""
    cut = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + ["<end>"]
           for i, t in texts.items()}
    words = Counter(w for i, ws in cut.items() if i not in held_out for w in ws)
    pairs = Counter(p for i, ws in cut.items() if i not in held_out for p in zip(ws, ws[1:]))
    n, v, weight = sum(words.values()), len(words), automaton_lm.BACKOFF_WEIGHT
    single = lambda w: (words[w] + 0.5) / (n + 0.5 * (v + 1))
    found = {}
    for i, ws in cut.items():
        score = log10(single(ws[0])) + sum(
            log10((pairs[a, b] + weight * single(b)) / (words[a] + weight)) for a, b in zip(ws, ws[1:])
        )
        found[i] = (len(ws), sum(words[w] > 0 for w in ws), n, sum(log10(single(w)) for w in ws), score)
    return found


def test_scores_equal_the_definition(spark, monkeypatch):
    random.seed(2)
    words = ["The", "a", "É", "é", "x\x85y", "sea", "SEA", "of", "Ka", "0"] + [f"w{i}" for i in range(60)]
    texts = {i: " \t\n"[i % 3].join(random.choices(words, k=random.randint(0, 80))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "never seen words", 303: "the sea of " * 20000}
    held_out = {i for i in texts if i % 5 == 2}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr(
        "*", "1 AS block", "'x' AS held_out", "2 AS score"
    )
    expected = plain_scores(texts, held_out)
    for size in (1 << 40, 20_000):  # one block, and several
        monkeypatch.setattr(automaton_lm, "BLOCK_BYTES", size)
        rows = automaton_lm.score_documents(docs, F.col("doc_id") % 5 == 2, new_run_dir(spark, "t")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.held_out == (r.doc_id in held_out)
            found = (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
            assert found == pytest.approx(expected[r.doc_id], rel=1e-9)


def test_empty_and_all_held_out(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = automaton_lm.score_documents(docs, F.lit(True), new_run_dir(spark, "t")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert automaton_lm.score_documents(docs.limit(0), F.lit(True), new_run_dir(spark, "t")).count() == 0
