"""Bin labels: parse ``[lo,hi)`` strings into numbers and format them back.

Spectra store a bin as a text label.  Parsing is done once with JVM-side
regular expressions (no Python UDF), so it stays inside whole-stage codegen.

* ``lo``, ``hi``, ``centre``: the label with all white space removed must be
  an opening bracket ``[`` or ``(``, a finite signed decimal number, a comma,
  a second number and a closing bracket ``)`` or ``]``; anything else
  (empty text, ``n/a``, ``[nan,nan)``, ``12000-13000``) gives nulls.
* ``lo_int``: the lower bound as an integer, only when the unchanged label
  starts with ``[`` directly followed by digits and a comma; negative and
  decimal bounds give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with optional sign: 12, -3, 0.5, .5, 7.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# Whole label after white space is removed.
LABEL = r"^[\[(](" + NUMBER + r"),(" + NUMBER + r")[\])]$"
# Unsigned integer lower bound at the start of the unchanged label.
INT_LOWER = r"^\[([0-9]+),"


def _stripped(label: Column) -> Column:
    return F.regexp_replace(label, r"\s", "")


def interval_lo(label: Column) -> Column:
    s = _stripped(label)
    return F.when(s.rlike(LABEL), F.regexp_extract(s, LABEL, 1).try_cast("double"))


def interval_hi(label: Column) -> Column:
    s = _stripped(label)
    return F.when(s.rlike(LABEL), F.regexp_extract(s, LABEL, 2).try_cast("double"))


def interval_centre(label: Column) -> Column:
    return (interval_lo(label) + interval_hi(label)) / F.lit(2.0)


def interval_lo_int(label: Column) -> Column:
    return F.when(
        label.rlike(INT_LOWER), F.regexp_extract(label, INT_LOWER, 1).try_cast("int")
    )


def format_interval(lo: Column, hi: Column) -> Column:
    """``[lo,hi)`` with integral bounds printed without a decimal point."""

    def num(c: Column) -> Column:
        return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(
            c.cast("string")
        )

    return F.concat(F.lit("["), num(lo), F.lit(","), num(hi), F.lit(")"))
