"""Tables that a stream adds to batch by batch, kept in a bounded number of folders.

Each micro-batch writes one folder, replaced if the batch is retried.  Before
every ``merge_after``-th batch the folders so far are merged into one.  Readers
take the newest merged folder and the batches after it, and ignore folders
that were not written completely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_AFTER = 16


class BatchStore:
    """Rows of ``schema`` in the folder ``root``; ``merge`` reduces the rows of several batches, which have a column ``batch``.

    With ``order``, rows are spread over tasks by ranges of these columns, so
    that a busy folder is written by several, and files are sorted by them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
        merge_after: int = MERGE_AFTER,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge, self.partition_by, self.order, self.merge_after = merge, list(partition_by), list(order), merge_after
        self._written: set[str] = set()

    def _files(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _base(self, merged: bool) -> str:
        return f"{self.root}/merged" if merged else self.root

    def _folder(self, batch_id: int, merged: bool = False) -> str:
        return f"{self._base(merged)}/batch={batch_id}"

    def _batches(self, merged: bool = False) -> list[int]:
        """Ids of the completely written folders, in order."""
        folder, files = self._files(self._base(merged))
        found = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        ids = [int(name.removeprefix("batch=")) for name in found if name.startswith("batch=")]
        return sorted(i for i in ids if files.exists(self._files(f"{self._folder(i, merged)}/_SUCCESS")[0]))

    def _current(self, before: int | None) -> tuple[list[int], list[int]]:
        """The merged folder to read, if any, and the batches after it."""
        merged, new = ([i for i in self._batches(m) if before is None or i < before] for m in (True, False))
        return merged[-1:], [i for i in new if not merged or i > merged[-1]]

    def _read(self, batches: list[int], merged: bool = False) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        if not batches:
            return self.spark.createDataFrame([], schema)
        paths = [self._folder(i, merged) for i in batches]
        return self.spark.read.schema(schema).option("basePath", self._base(merged)).parquet(*paths).select(*schema.names)

    def _write(self, rows: DataFrame, path: str) -> None:
        folder, files = self._files(path)
        if not files.exists(folder):
            self._written.add(path)
        rows = rows.select(*self.schema.names)
        if self.order:
            rows = rows.repartitionByRange(*self.order).sortWithinPartitions(*self.order)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches before one, with the ``batch`` that wrote or merged them."""
        merged, new = self._current(before)
        rows = self._read(new)
        return self.merge(self._read(merged, merged=True).unionByName(rows) if merged else rows)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([batch_id]).drop("batch")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch; if enough others came before it, merge those first."""
        merged, new = self._current(batch_id)
        if len(new) >= self.merge_after:
            self._write(self.read(batch_id), self._folder(new[-1], merged=True))
            # Readers may still use the folders just merged; those of the merge before are free.
            self._remove_through(merged[-1] if merged else -1, keep=merged)
        self._write(rows, self._folder(batch_id))

    def _remove_through(self, last: int, keep: list[int]) -> None:
        """Delete replaced folders, but only those that this object wrote."""
        for merged in (False, True):
            for i in self._batches(merged):
                path = self._folder(i, merged)
                if i <= last and path in self._written and not (merged and i in keep):
                    folder, files = self._files(path)
                    files.delete(folder, True)
                    self._written.remove(path)


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merging by which the latest batch that wrote a key has the last word."""

    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_last"))
        return last.select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in rows.columns])

    return merge
