"""Tables written between the steps of one job, and rows packed into blocks.

A written table cuts the lineage: after a lost executor Spark reads it again
instead of repeating the steps before it.  Everything goes to the shared folder
that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import new_work_dir, written

BLOCK_BYTES = 8 << 20


def blocks(rows: DataFrame, name: str, size: int = BLOCK_BYTES) -> DataFrame:
    """Rows packed into compressed blocks of about ``size`` bytes.

    Returns (block long, n_bytes long, data binary); ``unpack`` gives the rows of
    one block.  A block is what jobs exchange when single words or strings of a
    text must meet the same ones elsewhere: each block sends what is distinct in
    it once, however often it holds it.  A row longer than ``size`` is a block of
    its own.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        n, held, held_bytes = 0, [], 0

        def flush():
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 4))
            table = pa.Table.from_batches(held).combine_chunks()
            with pa.ipc.new_stream(sink, table.schema, options=options) as out:
                out.write_table(table)
            return pa.RecordBatch.from_pydict(
                {"block": [first + n], "n_bytes": [held_bytes], "data": [sink.getvalue().to_pybytes()]},
                schema=pa.schema([("block", pa.int64()), ("n_bytes", pa.int64()),
                                  ("data", pa.binary())]))

        for batch in batches:
            step = max(1, size * batch.num_rows // (4 * max(batch.nbytes, 1)))
            for at in range(0, batch.num_rows, step):
                held.append(batch.slice(at, step))
                held_bytes += held[-1].nbytes
                if held_bytes >= size:
                    yield flush()
                    n, held, held_bytes = n + 1, [], 0
        if held:
            yield flush()

    return written(rows.mapInArrow(pack, "block long, n_bytes long, data binary"), name)


def unpack(data: bytes) -> pa.Table:
    """The rows of one block."""
    return pa.ipc.open_stream(pa.py_buffer(data)).read_all()


def with_replies(packed: DataFrame, replies: DataFrame, run, schema) -> DataFrame:
    """Calls ``run(block, replies)`` for each block with the rows of its number in ``replies``."""
    return packed.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(run, schema)


def shards(packed: DataFrame, share: int = BLOCK_BYTES) -> int:
    """Into how many shards blocks deal what they exchange: one for ``share`` bytes of rows."""
    return 1 + (packed.agg(F.sum("n_bytes")).first()[0] or 0) // share


def squeezed(values: np.ndarray | bytes) -> bytes:
    return pa.Codec("zstd", 1).compress(
        values if isinstance(values, bytes) else np.ascontiguousarray(values).tobytes(), asbytes=True)


def restored(data: bytes, size: int, kind=None) -> np.ndarray | bytes:
    """What ``squeezed`` packed: ``size`` bytes, or as many values of type ``kind``."""
    n = size * np.dtype(kind).itemsize if kind else size
    raw = pa.Codec("zstd").decompress(data, n, asbytes=True) if n else b""
    return np.frombuffer(raw, kind) if kind else raw


class Rewritten:
    """A table that a job writes anew in each of its rounds, in a folder of its own.

    Only the last copy is kept: ``write`` deletes the one before, so frames made from
    it can't be used any more.  What it returns reads the new copy alone.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.copies = spark, new_work_dir(spark, name), 0

    def write(self, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{self.copies + 1}")
        if self.copies:
            before = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.copies}")
            before.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(before, True)
        self.copies += 1
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.copies}")
