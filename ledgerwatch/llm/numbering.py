"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.ordered import dense_index
from ledgerwatch.session import stored


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each ``group``, by ``order`` (nulls first).

    The rows are dealt out by ranges of (group, order), numbered inside their range and moved up by
    what lies before it, so a hot group is spread over many tasks.  Rows that are equal in ``order``
    may share a range border: they are told apart by their place in the stored input.  The input
    is computed once.
    """
    kept = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "numbering")
    keys = [F.col(c).asc_nulls_first() for c in (*group, *order, "_row")]
    # The identifier holds the partition in its upper bits and the place in it in its lower 33.
    placed = stored(kept.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_at", F.monotonically_increasing_id()).drop("_row"), "numbering")
    return dense_index(placed, group, [F.shiftright("_at", 33)], ["_at"], out).drop("_at")
