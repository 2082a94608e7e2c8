"""Work on the rows of a key in their order, for keys of any size.

``numbered`` gives every row its place among the rows of its key.  The rows
are dealt by ranges of key and order, so a key with many rows lies on many
tasks; only the number of rows per key and task is added up.
``joined_sha256`` digests texts joined in order while they stream past.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulspec.sources.sinks import write_table


def short_digest(*parts: Column | str) -> Column:
    """128 bits of the SHA-256 of binary columns that have a fixed length, or of one of any length."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def numbered(rows: DataFrame, key: str, order: list[Column | str], path: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within ``key``, and ``size``, the rows of the key.

    Rows without a key are left out.  Rows that are equal in ``order`` follow
    each other in any order.  The sorted rows are stored at ``path``.
    """
    dealt = rows.where(F.col(key).isNotNull()).repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    stored = write_table(dealt.withColumn("_row", F.monotonically_increasing_id()), path)
    # The upper bits of a row's number are its task.
    task = F.shiftright("_row", 33)
    whole = Window.partitionBy(key)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = stored.groupBy(key, task.alias("_task")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    spans = spans.select(
        key, "_task", (F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_start"),
        F.sum("_rows").over(whole).alias("size"),
    )
    return stored.withColumn("_task", task).join(spans, [key, "_task"]).withColumn(
        "place", F.col("_row") - F.col("_start")
    ).drop("_row", "_task", "_start")


def joined_sha256(rows: DataFrame, key: str, order: list[str], text: Column, separator: str) -> DataFrame:
    """``(key, sha256)``: lower-case digest of the texts of every key, joined in order.

    A task reads the sorted rows as a stream and never holds the joined text.
    """
    joint = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            pairs = zip(batch.column("key").to_pylist(), batch.column("text").to_pylist())
            for value, group in groupby(pairs, key=lambda pair: pair[0]):
                part = joint.join(text for _, text in group)
                if running is not None and value == current:
                    running.update(joint + part)
                    continue
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = value, hashlib.sha256(part)
            yield table(done)
        if running is not None:
            yield table([(current, running.hexdigest())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        keys, digests = zip(*done) if done else ((), ())
        return pa.record_batch([pa.array(keys, key_type), pa.array(digests, pa.string())], ["key", "sha256"])

    key_type = {"bigint": pa.int64(), "binary": pa.binary()}[dict(rows.dtypes)[key]]
    sorted_rows = rows.repartition(key).sortWithinPartitions(key, *order).select(
        F.col(key).alias("key"), text.cast("binary").alias("text")
    )
    found = sorted_rows.mapInArrow(digest, f"key {dict(rows.dtypes)[key]}, sha256 string")
    return found.withColumnRenamed("key", key)
