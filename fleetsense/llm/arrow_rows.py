"""Row-wise Python over Arrow batches with bounded memory.

``map_rows`` streams the rows of a partition through a generator and flushes the results in
small batches, so neither a long text nor a row that yields many results piles up in a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from fleetsense.llm.stage_tables import release_other_stages

FLUSH_ROWS = 4096
FLUSH_BYTES = 8 << 20


def map_rows(df: DataFrame, make: Callable[[], Callable[[tuple], Iterable[tuple]]], schema: str, holds: bool = False) -> DataFrame:
    """Apply a row function to every row of ``df``.

    ``make`` runs once per partition (it loads what the function needs) and returns a function
    from one row's values, in column order, to any number of result rows.  A function that ``holds``
    results back is called once more, with None, after the last row.
    """
    spark_schema: StructType = _parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_other_stages()
        row_function = make()
        out: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[] for _ in arrow_schema]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                columns = [c.to_pylist() for c in batch.slice(start, 256).columns]
                for row in zip(*columns):
                    for result in row_function(row):
                        out.append(result)
                        size += sum(len(v) for v in result if isinstance(v, (str, bytes)))
                        if len(out) >= FLUSH_ROWS or size >= FLUSH_BYTES:
                            yield flush()
                            out.clear()
                            size = 0
        if holds:
            out.extend(row_function(None))
        if out:
            yield flush()

    return df.mapInArrow(run, spark_schema)
