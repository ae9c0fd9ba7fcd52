"""Pass text to Python UDFs in size-bounded chunks, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from venuelens.functions.text import ColumnOrName, as_column
from venuelens.shipping import ship_library

CHUNK_BYTES = 1 << 20

# Minimum size counted per value, so that a chunk of empty values is also bounded.
MIN_VALUE_BYTES = 128

# The executor and Python worker each hold a few Arrow batches off-heap, at 64 MB each by default.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * CHUNK_BYTES

ByteChunks = Iterator[list[bytes]]


def map_byte_chunks(
    column: ColumnOrName,
    func: Callable[[ByteChunks], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply `func` to a column as an Arrow UDF, calling it once per partition.

    `func` receives the values as bytes (text as UTF-8, null as empty) in chunks of about 1 MB and
    yields one result array per chunk. Values are never split across chunks. Sets a small Arrow
    batch size on the session unless one is already configured.
    """
    spark = SparkSession.active()
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(_iter_chunks(batches))

    return process_batches(coalesce(as_column(column).cast("binary"), lit(b"")))


def _iter_chunks(batches: Iterator[pa.Array]) -> ByteChunks:
    chunk, chunk_size = [], 0
    for batch in batches:
        for value in batch:
            chunk.append(value.as_py())
            chunk_size += max(len(chunk[-1]), MIN_VALUE_BYTES)
            if chunk_size >= CHUNK_BYTES:
                yield chunk
                chunk, chunk_size = [], 0
    if chunk:
        yield chunk
