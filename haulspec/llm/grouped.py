"""Vectorised work on the groups of a sorted partition.

``groupBy().applyInPandas`` calls Python once per group, which is slow for
millions of tiny groups.  Here rows are dealt by key and sorted, and Python
sees frames that hold many whole groups at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def map_whole_groups(
    rows: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``work`` to frames of whole ``key`` groups, sorted by the bigint ``key``.

    Memory is bounded by one Arrow batch plus the largest group.
    """

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            keys = batch[key].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last == 0 and (not held or held[-1][key].iat[-1] == keys[0]):
                held.append(batch)
                continue
            yield work(pd.concat([*held, batch.iloc[:last]], ignore_index=True))
            held = [batch.iloc[last:]]
        if held:
            yield work(pd.concat(held, ignore_index=True))

    return rows.repartition(key).sortWithinPartitions(key).mapInPandas(frames, schema)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of two or more equal values in a sorted array."""
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    several = np.diff(cuts) > 1
    return cuts[:-1][several], cuts[1:][several]


def merge_groups(group: np.ndarray, row: int, partners: np.ndarray) -> list[int]:
    """Join the groups of a row's partners to its own; returns one partner for each group joined.

    ``group`` holds the group of every row and is changed in place.  The pairs
    of rows and returned partners form a spanning forest of all links.
    """
    others = np.flatnonzero(partners & (group != group[row]))
    if not len(others):
        return []
    merged, first = np.unique(group[others], return_index=True)
    group[np.isin(group, merged)] = group[row]
    return others[first].tolist()
