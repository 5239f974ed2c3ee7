"""Tables that change by whole partitions, without ever touching a file that a reader may use.

Each change writes new files to a folder of its own, ``batch=<id>``, and then a small manifest that says which batch holds
each partition now. A change counts once its manifest is in place: a job that stops before leaves the table as it was, and
running it again gives the same table. Older files stay where they are; `unused_batches` names those that no partition
needs any more. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFESTS = "_manifest"


class VersionedTable:
    """The table below ``path`` with one ``partition`` column, in Parquet or, with a header line, CSV."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, partition: str, file_format: str = "parquet"):
        self.spark, self.path, self.partition, self.file_format = spark, path.rstrip("/"), partition, file_format
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.options = {"header": "true"} if file_format == "csv" else {}

    def _path(self, *names: str):
        """A path and its file system, whichever store it is in."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *names]))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, *folder: str) -> list[str]:
        path, files = self._path(*folder)
        return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []

    def _versions(self) -> list[str]:
        return sorted(name for name in self._names(MANIFESTS) if name.endswith(".json"))

    def partitions(self) -> dict[str, str]:
        """The batch that holds each partition value; empty for a table that was never written."""
        versions = self._versions()
        if not versions:
            return {}
        path, files = self._path(MANIFESTS, versions[-1])
        stream = files.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, partitions: dict[str, str]) -> None:
        """Put the next manifest in place in one step: it is written under another name and then renamed."""
        version = int(self._versions()[-1].removesuffix(".json")) + 1 if self._versions() else 0
        draft, files = self._path(MANIFESTS, f"{uuid.uuid4().hex}.draft")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(partitions, sort_keys=True), "utf-8"))
        stream.close()
        target, _ = self._path(MANIFESTS, f"{version:012d}.json")
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another job is writing to {self.path}")

    def replace(self, rows: DataFrame, values: Collection[str] | None = None) -> list[str]:
        """Let ``rows`` take the place of the partitions ``values`` (default: all); return the values that have rows.

        Spark deals the rows by partition value, in files of even size: a large partition is written by many tasks.
        """
        batch = f"b{uuid.uuid4().hex}"
        dealt = rows.select(*self.schema.names).hint("rebalance", F.col(self.partition))
        writer = dealt.write.format(self.file_format).options(**self.options).partitionBy(self.partition)
        writer.save(f"{self.path}/batch={batch}")
        prefix = f"{self.partition}="
        written = [unquote(name.removeprefix(prefix)) for name in self._names(f"batch={batch}") if name.startswith(prefix)]
        kept = {} if values is None else {value: of for value, of in self.partitions().items() if value not in values}
        self._commit(kept | dict.fromkeys(written, batch))
        return written

    def read(self, values: Collection[str] | None = None) -> DataFrame:
        """The table as of now, or only the partitions ``values``; Spark prunes all other folders."""
        batches: dict[str, list[str]] = {}
        for value, batch in self.partitions().items():
            if values is None or value in values:
                batches.setdefault(batch, []).append(value)
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.format(self.file_format).options(**self.options).option("basePath", self.path)
        rows = reader.schema(self.schema).load([f"{self.path}/batch={batch}" for batch in batches])
        current = [(F.col("batch") == batch) & F.col(self.partition).isin(live) for batch, live in batches.items()]
        return rows.where(reduce(lambda a, b: a | b, current)).select(*self.schema.names)

    def unused_batches(self) -> list[str]:
        """Folders whose files no partition needs any more."""
        live = {f"batch={batch}" for batch in self.partitions().values()}
        return [f"{self.path}/{name}" for name in self._names() if name.startswith("batch=") and name not in live]
