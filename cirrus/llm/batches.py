"""Running numpy code over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 500


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``ROWS`` at a time and without copying them."""
    return (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS))


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    """Applies ``convert`` to every record batch of ``df``; it returns one array or list per column of ``schema``.

    The session bounds the bytes of a batch, and ``convert`` gets at most ``ROWS`` rows of it at a time, so memory does not
    follow the size of a partition. Lists may be longer or shorter than the batch.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            columns = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(convert(part), arrow)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]
