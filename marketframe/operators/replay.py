"""Replaying ordered events through a small state machine per key.

For rules whose next decision depends on the one before, such as an account that can only
spend what it has. Spark deals the events out by key and sorts them; each task then reads
its rows once, in order, and holds one key's state at a time. Callers reduce their tables
to the events that can change a decision first, so a busy key stays a short series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def replay(events: DataFrame, keys: Sequence[str], order: Sequence[str], machine: Callable[[], Callable[[tuple | None], list[tuple]]],
           schema: str, ending: bool = False) -> DataFrame:
    """Rows that ``machine()`` gives for each key's events, visited by ``order``.

    ``machine`` makes a fresh state for each key: a function from an event, as a tuple in
    the order of the frame's columns, to a list of output tuples. Missing numbers arrive as
    NaN and missing times as NaT. ``keys`` and ``order`` together should be unique. With
    ``ending``, the function is called once more after a key's last event, with None.
    """
    names = StructType.fromDDL(schema).names
    places = [events.columns.index(k) for k in keys]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, step = None, None
        for batch in batches:
            out: list[tuple] = []
            for row in batch.itertuples(index=False, name=None):
                key = tuple(row[p] for p in places)
                if step is None or key != current:
                    if step and ending:
                        out += step(None)
                    current, step = key, machine()
                out += step(row)
            yield pd.DataFrame(out, columns=names)
        if step and ending:
            yield pd.DataFrame(step(None), columns=names)

    return events.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
