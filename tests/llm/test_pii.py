import random
import re

from haulspec.llm.pii import KINDS, personal_data, redact, written
from haulspec.sources.sinks import new_run_dir
from pyspark.sql import functions as F

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain_spans(text):
    found = []
    for number, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), number, m.end()))
    return sorted(found)


def test_certain_spans_equal_the_plain_patterns(spark):
    random.seed(11)
    # Personal data made up for the test, glued together in odd ways.
    parts = ["a.b@mail.example.com", "x@y", "_c@d.ef", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.4",
             "4111 1111 1111 1111", "4111111111111111", "4111111111111112", "+1 (555) 010-2485", "+49 30 5550 1234",
             "555-0101", " ", " ", ",", "é😀", "word", "@", "+", "-", ".", "\n", "7", "(555) 010-9999", "joe (at) example.com"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 14))) for _ in range(800)]
    texts += [None, "", "no data", "9" * 40000, "a" * 60000 + "@", "1 " * 30000, "10.1.2.3 😀 " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "'clash' AS certain", "'clash' AS votes"
    )
    rows = personal_data(docs, new_run_dir(spark, "t")).select(
        "doc_id", "certain", written(F.concat("certain", "added")).alias("all")
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        expected = plain_spans(text)
        assert [tuple(s) for s in row.certain] == expected, repr(text[:200])
        listed = row["all"].split(",") if row["all"] else []
        assert {f"{KINDS[k]}:{a}:{b}" for a, k, b in expected} <= set(listed)


def test_redacts_and_adds_what_strict_patterns_miss(spark):
    # Personal data made up for the test. A card behind a phone number hides both from the strict patterns.
    rows = [(i, f"call +1 (555) 010-{1000 + i} 4111111111111111 now, mail j{i}@example.com") for i in range(40)]
    rows += [(100 + i, f"order no {10**13 + 37 * i} and version {i}.5") for i in range(40)]
    rows += [(200, None), (201, ""), (202, "plain words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS features")
    found = redact(docs, new_run_dir(spark, "t"))
    assert found.columns == docs.columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[3] == "call [PHONE] [CARD] now, mail [EMAIL]"
    assert texts[200] is None and texts[201] == "" and texts[202] == "plain words"
    assert sum(texts[100 + i] == rows[40 + i][1] for i in range(40)) >= 35
    assert redact(docs.limit(0), new_run_dir(spark, "t")).count() == 0


def test_redacts_overlapping_spans_whole(spark):
    # Personal data made up for the test.
    cases = {
        "call +33.1.42.68.53.00 now": "call [PHONE] now",
        "+45.12.34.56.78": "[PHONE]",
        "pay 4111 1111 1111 1111@example.com 😀": "pay [CARD] 😀",
        "a-4111111111111111-b@example.com, 10.0.0.1": "[EMAIL], [IP]",
        "é😀 +33.1.42.68.53.00, " * 2000: "é😀 [PHONE], " * 2000,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in redact(docs, new_run_dir(spark, "t")).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
