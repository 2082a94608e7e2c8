import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulspec.llm import kneser_ney as kn
from haulspec.sources.sinks import new_run_dir, write_table
from haulspec.sources.tables import table_path


def test_probabilities_of_every_context_sum_to_one(spark):
    texts = ["The old sea, the new road.", None, "", "ab " * 5000, "the old road 12 and the new sea"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    run = new_run_dir(spark, "t")
    blocks = write_table(kn.encode_blocks(docs), f"{run}/blocks")
    pairs = kn.count_pairs(blocks, docs.select("doc_id"), f"{run}/places").toPandas()
    assert pairs["n"].sum() == 8 + 5000 + 8
    model, unknown = kn.train(spark.createDataFrame(pairs), new_run_dir(spark, "t"))
    value = {r.key: r.value for r in model.collect()}
    words = pairs["word"].unique()
    assert sum(value[w] for w in words) + unknown == pytest.approx(1.0)
    for before, rows in pairs.groupby("before"):
        keys = kn._keys(np.array([before, *rows["word"]]), np.zeros(len(rows), int), np.arange(1, len(rows) + 1))
        assert sum(value[k] for k in keys[-len(rows):]) / value[before ^ kn.COUNT] + value[~before] == pytest.approx(1.0)


def test_blocks_do_not_change_results(spark, sf001, monkeypatch):
    docs = write_table(spark.read.parquet(table_path(sf001, "documents")).limit(100), new_run_dir(spark, "t"))
    whole = kn.judge_documents(docs, docs, new_run_dir(spark, "t")).select("doc_id", "perplexity").collect()
    monkeypatch.setattr(kn, "BLOCK_CHARS", 9000)
    parts = kn.judge_documents(docs, docs, new_run_dir(spark, "t")).select("doc_id", "perplexity").collect()
    assert len(whole) == 100 and dict(parts) == pytest.approx(dict(whole))


def test_perplexity_equals_a_dictionary_model(spark):
    """A text with known and unknown pairs against the formula, from plain counts of the trusted texts."""
    random.seed(8)
    texts = [" ".join(random.choices("one two three four five six seven eight".split(), k=30)) for _ in range(40)]
    asked = "one two nine three three"
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, asked])], "doc_id long, text string, lang string")
    run = new_run_dir(spark, "t")
    blocks = write_table(kn.encode_blocks(docs), f"{run}/blocks")
    pairs = write_table(kn.count_pairs(blocks, docs.where("doc_id < 40").select("doc_id"), f"{run}/places"), f"{run}/pairs")
    found = {r.doc_id: r.perplexity for r in kn.perplexities(blocks, *kn.train(pairs, run)).collect()}

    count = Counter((a, b) for t in texts for a, b in pairwise(["", *t.split()]))
    follows = Counter(b for _, b in count)

    def discounts(counts):
        n = Counter(counts)
        if not (n[1] and n[2] and n[3]):
            return kn.DISCOUNTS
        share = n[1] / (n[1] + 2 * n[2])
        exact = [i - (i + 1) * share * n[i + 1] / n[i] for i in (1, 2, 3)]
        return [d if 0 < d < i else other for i, d, other in zip((1, 2, 3), exact, kn.DISCOUNTS)]

    of_pair, of_word = discounts(count.values()), discounts(follows.values())
    rest = sum(of_word[min(n, 3) - 1] for n in follows.values()) / len(count)
    unknown = rest / (len(follows) + 1)

    def probability(before, word):
        alone = (follows[word] - of_word[min(follows[word], 3) - 1]) / len(count) + unknown if word in follows else unknown
        after = {b: n for (a, b), n in count.items() if a == before}
        if not after:
            return alone
        total, taken = sum(after.values()), sum(of_pair[min(n, 3) - 1] for n in after.values())
        mine = after[word] - of_pair[min(after[word], 3) - 1] if word in after else 0
        return mine / total + taken / total * alone

    for doc_id, text in ((40, asked), (3, texts[3])):
        logs = [math.log(probability(a, b)) for a, b in pairwise(["", *text.split()])]
        assert found[doc_id] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-5)


def test_tells_shuffled_and_invented_words_in_any_script(spark):
    random.seed(5)
    # Sentences made up for the test: each word has few that may follow it.
    letters = {"ru": "абвгдежзиклмнопрст", "el": "αβγδεζηθικλμνξοπ", "en": "abcdefghijklmnop"}
    rows = []
    for lang, signs in letters.items():
        words = ["".join(random.choices(signs, k=random.randint(3, 8))) for _ in range(200)]
        for i in range(300):
            at, text = random.randrange(200), []
            for _ in range(80):
                text.append(words[at])
                at = (at * 7 + random.randrange(4)) % 200
            rows.append(("good", lang, " ".join(text)))
            if i < 40:
                rows.append(("shuffled", lang, " ".join(random.sample(text, len(text)))))
                rows.append(("invented", lang, " ".join("".join(random.choices(signs, k=len(w))) for w in text)))
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, made string, lang string, text string")
    found = kn.judge_documents(docs, docs.where("made = 'good'"), new_run_dir(spark, "t"))
    for r in found.join(docs.select("doc_id", "made"), "doc_id").groupBy("made", "lang").agg(
            F.avg(F.col("kept").cast("int")).alias("share")).collect():
        assert r.share > 0.95 if r.made == "good" else r.share < 0.05, r


def test_tells_junk_from_trusted_text(spark, sf01):
    docs = spark.read.parquet(table_path(sf01, "documents")).selectExpr("*", "1 AS perplexity", "'x' AS kept")
    labels = spark.read.parquet(table_path(sf01, "labels"))
    train, test = labels.where("doc_id % 2 = 0 AND quality = 1"), labels.where("doc_id % 2 = 1")
    found = kn.judge_documents(docs, train, new_run_dir(spark, "t"))
    assert found.count() == docs.count()
    kept = {r.quality: r.share for r in found.join(test, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.9 and kept[0] < 0.4


def test_odd_rows(spark):
    rows = [(1, "a plain trusted text", "en"), (2, None, "en"), (3, "", None), (4, "a plain trusted text", "xx"),
            (5, "$$$$ #### $$$$", None), (1, "a plain trusted text", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = kn.judge_documents(docs, docs.where("doc_id = 1"), new_run_dir(spark, "t")).collect()
    assert sorted((r.doc_id, r.kept) for r in found) == [
        (1, True), (1, True), (2, False), (3, False), (4, True), (5, False)]
    untrained = kn.judge_documents(docs, docs.limit(0), new_run_dir(spark, "t")).collect()
    assert sorted((r.doc_id, r.kept) for r in untrained) == [
        (1, True), (1, True), (2, False), (3, False), (4, True), (5, True)]
    assert kn.judge_documents(docs.limit(0), docs.limit(0), new_run_dir(spark, "t")).count() == 0
