import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from haulspec.llm import bpe
from haulspec.sources.sinks import new_run_dir, write_table


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_numbers_words_and_shares_endings():
    words = sorted(w.encode() for w in ["", "tap", "taps", "top", "tops", "stop", "stops", "é", "ée"])
    built = bpe.build_automaton(words)
    encoder = bpe.Encoder([], [bytes([b]) for b in range(256)], {})
    encoder.lexicon = {k: memoryview(np.array(v, "<i4")) for k, v in built.items()} | {
        "ids": memoryview(np.arange(len(words), dtype="<i4")),
        "ids_at": memoryview(np.arange(len(words) + 1, dtype="<i4")),
    }
    for number, word in enumerate(words):
        assert encoder.find(word) == np.array([number], "<i4").tobytes()
    for other in [b"t", b"tapss", b"x", b"sto", b"\xc3"]:
        assert encoder.find(other) is None
    letters = sum(map(len, words)) + 1
    assert len(built["final"]) < letters / 2


def test_same_ids_and_text_as_the_tokenizers_library(spark, tokenizer_file):
    random.seed(3)
    # Odd texts made up for the test: white space of all kinds, special tokens, rare scripts, long runs.
    signs = "ab'sZ éßİ \t\n\r\x0b\x1c\x85​　 12²Ⅷ٣_-!…😀́漢字𝔸\x00<|endoftext|>"
    texts = ["".join(random.choices(signs, k=random.randint(0, 60))) for _ in range(600)]
    latin = "".join(c for c in signs if c < "\u0250") + "'lɏªµ½\xa0"
    texts += ["".join(random.choices(latin, k=random.randint(0, 60))) for _ in range(600)]
    texts += ["the cat's hat " * 3000, "x" * 5000, " " * 700, "<|endoftext|>", "a  <|endoftext|>  b", "", "we'll  see\n\n"]
    texts += ["".join(random.choices("etaoinshr", k=40_000)), "".join(random.choices("漢字仮名", k=5000))]
    docs = spark.createDataFrame(
        [(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string"
    ).selectExpr("*", "'clash' AS ids", "1 AS decoded")
    library = tokenizers.Tokenizer.from_file(tokenizer_file)
    rows = bpe.round_trip(docs, tokenizer_file, new_run_dir(spark, "t")).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = [*texts, ""][row.doc_id]
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr(text)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip(docs.limit(0), tokenizer_file, new_run_dir(spark, "t")).count() == 0


def test_a_million_letters_without_a_space(tokenizer_file):
    random.seed(4)
    letters = "".join(random.choices("etaoinshrdlu", k=1_000_000))
    rules = bpe.Rules(tokenizer_file)
    found = bpe.Encoder(rules.merges, rules.tokens, rules.special).encode(letters)
    library = tokenizers.Tokenizer.from_file(tokenizer_file)
    assert np.frombuffer(found, "<u4").tolist() == library.encode(letters, add_special_tokens=False).ids


def test_stored_ids_decode(spark, tokenizer_file):
    texts = {1: "Some words, é😀", 2: "", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = bpe.encode_documents(docs, tokenizer_file, new_run_dir(spark, "t"))
    ids = write_table(ids, new_run_dir(spark, "t"))
    tokenizer = bpe.Tokenizer(spark, tokenizer_file, [])
    found = ids.select("doc_id", tokenizer.decode(F.col("ids")).alias("text")).collect()
    assert {r.doc_id: r.text for r in found} == {k: t or "" for k, t in texts.items()}
