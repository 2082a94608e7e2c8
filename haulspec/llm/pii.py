"""Personal data in texts: email addresses, IP addresses, payment cards, phone numbers.

Strict patterns find the certain spans.  Other number groups and spelled-out
addresses are candidates.  On each candidate several labelers vote: patterns
for its shape, word lists for what stands before it, and rules for its
surroundings.  Expectation-maximisation over the counted vote patterns
estimates how reliable each labeler is, without labelled data, and the
resulting probabilities train a naive Bayes classifier of spans, which decides
on the candidates.  Certain spans always stay.

Everything runs as Spark expressions.  Only sums over all candidates, one row
for each vote pattern or feature value, reach the driver; their number is
bounded by the labelers and features, not by the data.

Positions count code points from 0, ends are exclusive.  Null texts have no
spans and stay null when redacted.  Texts that hold the noncharacters U+FDD0
to U+FDD3 get a mark for them when redacted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers keep the patterns linear on long runs; a match starts
#: where a run of its characters starts, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IP = rf"^(?:{BYTE}\.){{3}}{BYTE}$"
#: A character that every match of a pattern holds, to pass over other texts quickly.
HOLDS = {"email": "@", "ip": ".", "phone": "+"}
#: Texts without any of these hold neither spans nor candidates.
WORTH_A_LOOK = r"[0-9@]|[\[(]at[\])]"

#: What may be personal data without matching a strict pattern.
CANDIDATE = (
    r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"
    r"|(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)[\x20.-]?|(?<![0-9.-])[0-9]{3}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])"
    r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63})++"
)
#: Words before personal data, and words before other numbers.
CUES = r"(?i)\b(?:tel|phone|call|fax|mobile?|cell|telefon|téléphone|teléfono|mail|contact|kontakt|card|karte|carte|tarjeta|visa)\b"
OTHER = r"(?i)\b(?:isbn|issn|doi|id|no|nr|order|invoice|version|page|sku|part|serial)\b"
NEAR_CHARS = 24

FIRST_MARK = 0xFDD0
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"
CANDIDATES = "array<struct<start:bigint,kind:int,end:bigint,votes:array<int>,features:array<string>>>"
STEPS = 25


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _cut(text: Column, pattern: str, body: Callable[[Column, Column], Column]) -> Column:
    """``body(gaps, matches)``: the text around the matches, and the matches."""
    return _let(
        F.struct(
            F.split(text, pattern, -1).alias("gaps"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
        ),
        lambda cut: body(cut["gaps"], cut["matches"]),
    )


def _before(lengths: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each number of a non-empty array those before it, joined from 0 on, in two levels."""
    block = 256

    def add(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("bigint"), join)

    def over(sums: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(lengths) - 1),
            lambda i: join(
                sums[F.floor(i / block).cast("int")],
                add(F.slice(lengths, (F.floor(i / block) * block + 1).cast("int"), i % block)),
            ),
        )

    blocks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int"))
    return _let(
        F.transform(blocks, lambda b: add(F.slice(lengths, b * block + 1, F.lit(block)))),
        lambda totals: _let(F.transform(blocks, lambda b: add(F.slice(totals, F.lit(1), b))), over),
    )


def _sums_before(lengths: Column) -> Column:
    """For each number of a non-empty array the sum of those before it."""
    return _before(lengths, lambda a, x: a + x)


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, body, before, after) for the matches of a pattern."""

    def place(gaps: Column, matches: Column) -> Column:
        lengths = F.zip_with(
            gaps, matches, lambda g, m: (F.length(g) + F.coalesce(F.length(m), F.lit(0))).cast("bigint")
        )
        return _let(_let(lengths, _sums_before), lambda sums: F.transform(
            matches,
            lambda m, i: F.struct(
                (sums[i] + F.length(gaps[i])).alias("start"),
                (sums[i] + F.length(gaps[i]) + F.length(m)).alias("end"),
                m.alias("body"),
                F.right(gaps[i], F.lit(NEAR_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(NEAR_CHARS)).alias("after"),
            ),
        ))

    return _cut(text, pattern, place)


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def _checksum(digits: Column) -> Column:
    """Whether the last digit fits the others, as on payment cards."""
    return F.call_function("luhn_check", digits)


def _valid(kind: str, body: Column) -> Column:
    """Whether a match of a strict pattern counts."""
    digits = F.length(_digits(body))
    return {
        "email": F.lit(True),
        "ip": body.rlike(IP),
        "card": F.when(digits.between(12, 19), _checksum(_digits(body))).otherwise(False),
        "phone": digits.between(9, 15),
    }[kind]


def _marked(text: Column) -> Column:
    """The text with every character of a certain span replaced by its kind's mark."""

    def mark(kind: str) -> Callable[[Column, Column], Column]:
        sign = F.lit(chr(FIRST_MARK + KINDS.index(kind)))
        return lambda gaps, matches: F.array_join(F.zip_with(gaps, matches, lambda g, m: F.concat(
            g, F.when(m.isNull(), "").when(_valid(kind, m), F.repeat(sign, F.length(m))).otherwise(m)
        )), "")

    for kind in KINDS:
        text = _let(text, lambda t: F.when(_may_hold(t, kind), _cut(t, PATTERNS[kind], mark(kind))).otherwise(t))
    return text


def _kind_of(body: Column) -> Column:
    """Position in ``KINDS`` of what a candidate would be."""
    return (
        F.when(body.rlike(r"[\[(]at[\])]"), KINDS.index("email"))
        .when(body.rlike(r"^[+(]|^[0-9]{3}[\x20.-]"), KINDS.index("phone"))
        .otherwise(KINDS.index("card"))
    )


def _votes(body: Column, before: Column, after: Column) -> Column:
    """One vote of each labeler: 1 personal, 0 not, null no opinion."""
    kind, digits = _kind_of(body), F.length(_digits(body))
    marks = f"[{chr(FIRST_MARK)}-{chr(FIRST_MARK + len(KINDS) - 1)}]"
    shape = (
        F.when(kind == KINDS.index("card"), _checksum(_digits(body)))
        .when(kind == KINDS.index("phone"), body.rlike(r"\([0-9]{3}\)|^[0-9]{3}([\x20.-])[0-9]{3}\1[0-9]{4}$"))
        .otherwise(body.rlike(r"[A-Za-z]{2,}$"))
    )
    size = F.when(kind == KINDS.index("card"), digits.between(13, 16) & _digits(body).rlike("^[3-6]")).when(
        kind == KINDS.index("phone"), digits.between(10, 13)
    )
    listed = F.when(before.rlike(CUES), True).when(before.rlike(OTHER), False)
    apart = ~(before.rlike(r"[0-9#$€£/.,-]$") | after.rlike(r"^[.,/-]?[0-9]|^[%€$£]"))
    company = F.when(before.rlike(marks) | after.rlike(marks), True)
    return F.array(*[v.cast("int") for v in (shape, size, listed, apart, company)])


LABELERS = 5


def _features(body: Column, before: Column, after: Column) -> Column:
    """What the classifier sees of a candidate, a few values each."""
    return F.array(
        F.concat(F.lit("kind "), _kind_of(body).cast("string")),
        F.concat(F.lit("digits "), F.least(F.length(_digits(body)), F.lit(20)).cast("string")),
        F.concat(F.lit("signs "), F.array_join(F.array_sort(F.array_distinct(
            F.regexp_extract_all(body, F.lit(r"[+( .-]"), F.lit(0)))), "")),
        F.concat(F.lit("checksum "), _checksum(_digits(body)).cast("string")),
        F.concat(F.lit("cue "), before.rlike(CUES).cast("string"), before.rlike(OTHER).cast("string")),
        F.concat(F.lit("next to "), before.rlike(r"[^\s]$").cast("string"), after.rlike(r"^[^\s.,;]").cast("string")),
    )


@dataclass(frozen=True)
class SpanModel:
    """Log-odds of the span classifier: a base value and one for each feature value."""

    base: float
    weights: dict[str, float]

    def accepts(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*[F.lit(x) for item in sorted(self.weights.items()) for x in item])
        score = F.aggregate(
            features, F.lit(self.base), lambda total, f: total + F.coalesce(F.try_element_at(table, f), F.lit(0.0))
        )
        return score > 0


def _may_hold(text: Column, kind: str) -> Column:
    return text.contains(HOLDS[kind]) if kind in HOLDS else F.lit(True)


def _certain_spans(text: Column, kind: str) -> Column:
    spans = F.transform(
        F.filter(_matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["body"])),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")
        ),
    )
    return F.when(_may_hold(text, kind), spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def _all_certain(text: Column) -> Column:
    """The certain spans of all kinds, by start."""
    return F.array_sort(F.concat(*[_certain_spans(text, kind) for kind in KINDS])).cast(SPANS)


def _covered(text: Column) -> Column:
    """The text with its certain spans replaced by marks.

    Spans that overlap become one, of the kind that starts first.
    """
    piece = 256
    marks = F.array(*[F.lit(chr(FIRST_MARK + i)) for i in range(len(KINDS))])
    length = F.length(text).cast("bigint")
    end = F.struct(length.alias("start"), F.lit(0).alias("kind"), length.alias("end"))

    def cover(spans: Column, pieces: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            # Cut from the few pieces around it, so that many spans in a long text take linear time.
            first = F.floor(start / piece)
            near = F.slice(pieces, (first + 1).cast("int"), (F.floor(end / piece) - first + 1).cast("int"))
            return F.substring(F.array_join(near, ""), (start - first * piece + 1).cast("int"), (end - start).cast("int"))

        reached = _before(F.transform(spans, lambda s: s["end"]), lambda a, x: F.greatest(a, x))
        # ``reached`` is where the spans before this one end; a span that starts earlier belongs to them.
        firsts = F.filter(
            F.zip_with(spans, reached, lambda s, r: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), r.alias("reached"))),
            lambda s: s["start"] >= s["reached"],
        )
        return _let(firsts, lambda found: F.array_join(F.transform(found, lambda s, i: F.concat(
            F.when(i == 0, "").otherwise(_let(F.get(found, i - 1), lambda last: F.repeat(
                F.element_at(marks, last["kind"] + 1), (s["reached"] - last["start"]).cast("int")
            ))),
            part(s["reached"], s["start"]),
        )), ""))

    return _let(_all_certain(text), lambda spans: F.when(F.size(spans) == 0, text).otherwise(_let(
        F.struct(
            F.concat(spans, F.array(end).cast(SPANS)).alias("spans"),
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{piece}}}"), F.lit(0)).alias("pieces"),
        ),
        lambda both: cover(both["spans"], both["pieces"]),
    )))


def find_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, certain, candidates)`` for every row of ``docs`` (doc_id, text)."""
    text = F.col("text")
    certain = _all_certain(text)
    candidates = F.transform(_matches(_marked(text), CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), _kind_of(s["body"]).alias("kind"), s["end"].alias("end"),
        _votes(s["body"], s["before"], s["after"]).alias("votes"),
        _features(s["body"], s["before"], s["after"]).alias("features"),
    )).cast(CANDIDATES)
    found = F.when(text.rlike(WORTH_A_LOOK), F.struct(certain.alias("certain"), candidates.alias("candidates")))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        F.coalesce("found.certain", F.array().cast(SPANS)).alias("certain"),
        F.coalesce("found.candidates", F.array().cast(CANDIDATES)).alias("candidates"),
    )


def train_span_model(found: DataFrame, run_dir: str) -> SpanModel:
    """Estimate the labelers by expectation-maximisation and train the classifier on the result."""
    counted = write_table(
        found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").agg(
            F.count(F.lit(1)).alias("n")
        ),
        f"{run_dir}/votes",
    )
    patterns = write_table(counted.groupBy("votes").agg(F.sum("n").alias("n")), f"{run_dir}/vote-patterns")
    votes = [F.col("votes")[j] for j in range(LABELERS)]
    # The start trusts every labeler a little.
    share, right, wrong = 0.5, [0.7] * LABELERS, [0.3] * LABELERS

    def personal() -> Column:
        odds = F.lit(log(share / (1 - share)))
        for vote, a, b in zip(votes, right, wrong):
            odds += F.when(vote == 1, log(a / b)).when(vote == 0, log((1 - a) / (1 - b))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    for _ in range(STEPS):
        p, n = personal(), F.col("n")
        sums = patterns.agg(
            F.sum(n), F.sum(n * p),
            *[F.sum(F.when(v == 1, n * p)) for v in votes], *[F.sum(F.when(v.isNotNull(), n * p)) for v in votes],
            *[F.sum(F.when(v == 1, n * (1 - p))) for v in votes], *[F.sum(F.when(v.isNotNull(), n * (1 - p))) for v in votes],
        ).first()
        if not sums[0]:
            return SpanModel(0.0, {})
        values = [x or 0.0 for x in sums[2:]]
        parts = [values[i * LABELERS : (i + 1) * LABELERS] for i in range(4)]
        before = share, *right, *wrong
        share = (sums[1] + 1) / (sums[0] + 2)
        # Two made-up votes at the start's rates keep the rates off 0 and 1.
        right = [(yes + 1.4) / (total + 2) for yes, total in zip(parts[0], parts[1])]
        wrong = [(yes + 0.6) / (total + 2) for yes, total in zip(parts[2], parts[3])]
        if max(abs(x - y) for x, y in zip(before, (share, *right, *wrong))) < 1e-4:
            break
    p = personal()
    rows = (
        counted.select(F.explode("features").alias("feature"), "n", p.alias("p"))
        .groupBy("feature").agg(F.sum(F.col("n") * F.col("p")), F.sum(F.col("n") * (1 - F.col("p")))).collect()
    )
    total = counted.agg(F.sum("n"), F.sum(F.col("n") * p)).first()
    yes, no = total[1] + 1, total[0] - total[1] + 1
    return SpanModel(log(yes / no), {
        f: log((a + 0.5) / (yes + 0.5) / ((b + 0.5) / (no + 0.5))) for f, a, b in rows
    })


def personal_data(docs: DataFrame, run_dir: str) -> DataFrame:
    """``(doc_id, certain, added)`` for every row of ``docs`` (doc_id, text).

    Both are arrays of (start, kind, end), ``kind`` a position in ``KINDS``.
    """
    found = write_table(find_spans(docs), f"{run_dir}/spans")
    model = train_span_model(found, run_dir)
    added = F.transform(
        F.filter("candidates", lambda c: model.accepts(c["features"])),
        lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")),
    )
    return found.select("doc_id", "certain", added.alias("added"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start and kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"]
    )), ",")


def redact(docs: DataFrame, run_dir: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    model = train_span_model(write_table(find_spans(docs), f"{run_dir}/spans"), run_dir)
    marks = F.array(*[F.lit(chr(FIRST_MARK + i)) for i in range(len(KINDS))])

    def mark(gaps: Column, matches: Column) -> Column:
        def one(m: Column, i: Column) -> Column:
            features = _features(m, F.right(gaps[i], F.lit(NEAR_CHARS)), F.left(gaps[i + 1], F.lit(NEAR_CHARS)))
            return F.concat(gaps[i], F.when(
                model.accepts(features), F.repeat(F.element_at(marks, _kind_of(m) + 1), F.length(m))
            ).otherwise(m))

        return F.concat(F.array_join(F.transform(matches, one), ""), F.element_at(gaps, -1))

    # Marking kind by kind again finds what only a neighbouring span had hidden.
    text = _let(_covered(F.col("text")), lambda covered: _cut(_marked(covered), CANDIDATE, mark))
    for number, kind in enumerate(KINDS):
        text = F.regexp_replace(text, f"{chr(FIRST_MARK + number)}+", f"[{kind.upper()}]")
    return docs.withColumn("text", F.when(F.col("text").rlike(WORTH_A_LOOK), text).otherwise(F.col("text")))
