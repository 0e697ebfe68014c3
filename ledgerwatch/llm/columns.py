"""Columns computed from whole texts, a bounded slice of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.llm.words import slices

TEXT = "_text"


def with_computed(frame: DataFrame, keep: Sequence[str], added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                  using: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` of each row, followed by the columns ``added`` (as DDL).

    ``compute`` gets rows with their ``text`` as column ``TEXT``, the columns ``keep`` and the columns
    ``using``, and returns one array per added column.  A kept ``text`` is sent once and serves as ``TEXT``.
    A kept column with the name of an added one is an error.
    """
    new = StructType.fromDDL(added)
    if clash := set(keep) & set(new.names):
        raise ValueError(f"rename the columns {sorted(clash)}: this step adds columns of these names")
    sent = [*keep, *using]
    rows = frame.select(*sent, *([] if "text" in sent else [F.col("text").cast("string").alias(TEXT)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if TEXT not in batch.schema.names:
                batch = batch.append_column(TEXT, batch.column("text"))
            for part in slices(batch, TEXT):
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in range(len(keep))], *compute(part)],
                                                 names=[*keep, *new.names])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:len(keep)], *new.fields]))
