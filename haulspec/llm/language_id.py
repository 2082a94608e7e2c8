"""Language identification by compression.

Every language gets a zstandard dictionary made of raw sample text in lower
case.  A text, in lower case too, is compressed once with each dictionary, whole, in chunks; the dictionary that
gives the fewest bytes names the language.  The score is the relative gap
between the best and the second-best size, so it is near 0 when two languages
explain a text equally well.  Texts with a narrow gap are rejected.

Defined results: null texts and texts without a letter are ``und`` with score
0 and are rejected; equal sizes go to the language that sorts first; with no
labelled text at all every text is ``und``; with a single learned language
there is no gap to measure and every text with a letter gets that language
with score 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"
LEVEL = 3
#: Bytes compressed at a time, so that the dictionary counts equally along a long text.
CHUNK_BYTES = 4096
FRAME_BYTES = 6  # what an empty frame costs; it says nothing about the language


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionary content by language, and the smallest gap that is accepted."""

    dictionaries: dict[str, bytes]
    min_margin: float


def learn_languages(
    labelled: DataFrame, samples: int = 96, sample_chars: int = 2000, min_margin: float = 0.005
) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    The sample is bounded: per language the ``samples`` documents with the
    smallest hash of doc_id give at most ``sample_chars`` characters each.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [
        r["doc_id"]
        for r in usable.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= samples)
        .select("doc_id")
        .distinct()
        .collect()
    ]
    rows = (
        usable.where(F.col("doc_id").isin(chosen))
        .select("lang", "doc_id", F.substring("text", 1, sample_chars).alias("text"))
        .collect()
        if chosen
        else []
    )
    content: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        content.setdefault(row["lang"], []).append(row["text"].lower().encode())
    return LanguageModel({k: b"\n".join(v) for k, v in content.items()}, min_margin)


def compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    """Compressed bytes of the whole text, without the cost of the frames."""
    return sum(
        len(compressor.compress(text[at : at + CHUNK_BYTES])) - FRAME_BYTES
        for at in range(0, len(text), CHUNK_BYTES)
    )


def _compressors(model: LanguageModel) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang in sorted(model.dictionaries):
        content = zstandard.ZstdCompressionDict(
            model.dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        content.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(
            level=LEVEL, dict_data=content, write_checksum=False, write_content_size=False
        )))
    return made


def language(text: Column, model: LanguageModel) -> Column:
    """Struct ``(lang, score, accepted)`` of a text column."""

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def classify(texts: pa.Array) -> pa.Array:
        compressors = _compressors(model)
        langs, scores = [], []
        for scalar in texts:
            body = scalar.as_py()
            if not compressors or body is None or not any(map(str.isalpha, body)):
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            raw = body.lower().encode()
            sizes = sorted((max(compressed_size(c, raw), 1), lang) for lang, c in compressors)
            langs.append(sizes[0][1])
            scores.append(1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
        accepted = [
            lang != UNDETERMINED and score >= model.min_margin
            for lang, score in zip(langs, scores)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["lang", "score", "accepted"],
        )

    return classify(text)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` for every row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", language(F.col("text"), model).alias("found")).select(
        "doc_id",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"),
    )


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, all columns unchanged."""
    return docs.where(language(F.col("text"), model)["accepted"])
