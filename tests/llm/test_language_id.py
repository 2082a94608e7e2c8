import pytest

from haulspec.llm.language_id import keep_identified, learn_languages, predict_languages

WORDS = {
    "en": "the house of winter and the long road that leads over the hill to the sea",
    "de": "das Haus im Winter und der lange Weg, der über den Hügel zum Meer führt",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, f"{text} {i}", lang) for i in range(20) for lang, text in WORDS.items()]
    rows += [(90, None, "en"), (91, "unlabelled text", None)]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_predicts_and_rejects(spark, model):
    # Texts made up for the test: a clear one per language, odd ones, a very long one.
    rows = [
        (1, "the long winter and the road to the house"),
        (2, "DER LANGE WINTER UND DER WEG ZUM HAUS"),
        (3, None), (4, ""), (5, "123 +++ 456"), (6, "über den Hügel zum Meer " * 20000), (7, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'clash' AS score", "'clash' AS lang_pred"
    )
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert found[7].lang_pred in WORDS and not found[7].accepted
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 6]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(empty)
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in predict_languages(docs, model).collect()] == [(1, "und", 0.0, False)]
    assert predict_languages(empty, model).count() == 0
