"""Run a small per-document function over a DataFrame in Arrow batches.

Spark partitions and schedules the work; the function sees at most
``ROWS_AT_ONCE`` documents at a time, so a task's memory does not grow with
its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

ROWS_AT_ONCE = 256

Columns = dict[str, Sequence]


def map_batches(
    df: DataFrame,
    columns: Sequence[str],
    schema: str,
    start: Callable[[], Callable[[dict[str, list]], Columns]],
    as_bytes: Sequence[str] = (),
) -> DataFrame:
    """Apply the function that ``start()`` returns to the rows of ``df``.

    ``start`` runs once per task.  Its function takes the values of
    ``columns`` as lists and returns the output columns, which may hold more
    or fewer rows.  If it has a method ``rest``, that gives the columns that are
    left at the end of the task.  Text columns named in ``as_bytes`` arrive as UTF-8 bytes.
    """
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    out = to_arrow_schema(struct)

    def record_batch(made: Columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(made.get(f.name, []), type=f.type) for f in out], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                values = {
                    name: (part.column(i).cast(pa.binary()) if name in as_bytes else part.column(i)).to_pylist()
                    for i, name in enumerate(columns)
                }
                yield record_batch(work(values))
        if hasattr(work, "rest"):
            yield record_batch(work.rest())

    return df.select(*columns).mapInArrow(run, struct)
