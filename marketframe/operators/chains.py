"""Following links from row to row, such as from a trade to the next one it leaves room for.

A series can be one long chain, and following it link by link needs one task that reads it
in order. Here all links double their reach in each pass instead: after the first pass they
lead two rows on, then four, then eight. The rows found so far double with them, so a chain
of a million rows takes twenty passes of plain joins, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import materialize


def follow(starts: DataFrame, links: DataFrame, keys: Sequence[str], at: str, to: str) -> DataFrame:
    """Every row (``keys``, ``at``) on the chains that begin at ``starts``, these included.

    ``links`` has at most one row for each ``keys`` and ``at``; it leads to the row at
    ``to``, which must lie further on, or nowhere if that is null. ``starts`` holds one row
    for each of its ``keys``.
    """
    jumps = materialize(links.select(*keys, at, to).filter(F.col(to).isNotNull()))
    reached = materialize(starts.select(*keys, at))
    while True:
        ahead = materialize(reached.join(jumps, [*keys, at]).select(*keys, F.col(to).alias(at)))
        if ahead.isEmpty():
            return reached
        reached = reached.unionByName(ahead)
        second = jumps.select(*keys, F.col(at).alias(to), F.col(to).alias("_beyond"))
        jumps = materialize(jumps.join(second, [*keys, to]).select(*keys, at, F.col("_beyond").alias(to)))
