"""Versioned storage with atomic commits for internal tables, models and deliveries.

Every write goes to a new numbered directory under the output path and becomes visible only once
its ``_COMMIT`` file exists::

    listings/v000001-5f0c2a9e/part-00000.parquet
    listings/v000001-5f0c2a9e/_COMMIT

Readers use the latest commit. An interrupted job therefore leaves the previous version intact, and
a table can be rewritten from its own contents. Data written by earlier runs is never deleted.
Results intended for other tools go to fixed paths instead; see ``results``.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.sources.files import FileSystem
from linernotes.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]{8}")
_COMMIT = "_COMMIT"
_PARTITION_COLUMN = "part"

# The minimum number of stored parts that an upsert compacts at once.
MERGE_AT_LEAST = 4


class RowCountError(ValueError):
    """A write had an unexpected row count and was not committed."""


class VersionedOutput:
    """A directory of numbered versions, of which the latest committed one is current.

    ``facts`` holds the commit metadata of the current version, such as its row count or source
    input. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark, self.path)
        self.facts = self._newest_commit()

    @property
    def exists(self) -> bool:
        return bool(self.facts)

    @property
    def current(self) -> str:
        """The directory of the current version."""
        return f"{self.path}/{self._fact('version')}"

    @contextmanager
    def new_version(self, metadata: dict) -> Iterator[str]:
        """Yield a new version directory, then commit it with ``metadata`` or delete it on error."""
        version_number = max(self._versions().values(), default=0) + 1
        version_name = f"v{version_number:06d}-{uuid.uuid4().hex[:8]}"
        version_dir = f"{self.path}/{version_name}"
        metadata["version"] = version_name
        try:
            yield version_dir
            self.files.write_text(
                f"{version_dir}/{_COMMIT}.pending", json.dumps(metadata)
            )
        except BaseException:
            self.files.remove(version_dir)
            raise
        self.files.rename(
            f"{version_dir}/{_COMMIT}.pending", f"{version_dir}/{_COMMIT}"
        )
        self.facts = metadata
        log.info("committed %s", version_dir)

    def _fact(self, name: str):
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.facts[name]

    def _versions(self) -> dict[str, int]:
        matches = map(_VERSION_NAME.fullmatch, self.files.names(self.path))
        return {match[0]: int(match[1]) for match in matches if match}

    def _newest_commit(self) -> dict:
        versions = self._versions()
        for name in sorted(versions, key=versions.get, reverse=True):
            commit_path = f"{self.path}/{name}/{_COMMIT}"
            if self.files.exists(commit_path):
                return json.loads(self.files.read_text(commit_path))
        return {}


class Table(VersionedOutput):
    """A versioned Parquet table. Each commit lists the table's data directories, or *parts*."""

    @property
    def parts(self) -> list[str]:
        return self.facts.get("parts", [])

    def read(self) -> DataFrame:
        """Read the current version with the schema it was written with."""
        return self._read(self.parts)

    def added_to(self, previous_parts: list[str]) -> DataFrame | None:
        """Return the rows appended after ``previous_parts``, or None if any part was rewritten."""
        prefix = self.parts[: len(previous_parts)]
        new_parts = self.parts[len(previous_parts) :]
        return self._read(new_parts) if prefix == previous_parts else None

    def replace(
        self, df: DataFrame, expected_rows: int | None = None, **metadata
    ) -> "Table":
        """Overwrite the table with ``df``, validating against ``expected_rows`` if given."""
        return self._write(df, [], expected_rows, metadata)

    def append(self, df: DataFrame, **metadata) -> "Table":
        """Append ``df`` without rewriting existing rows."""
        return self._write(df, self.parts, None, metadata)

    def upsert(
        self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], **metadata
    ) -> "Table":
        """Upsert into a merge-on-read table, whose readers apply ``merge`` to deduplicate by key.

        Compaction starts at a part only once the later parts total at least as many rows as it
        holds. Both the number of parts and the write amplification thus grow logarithmically.
        """
        row_counts = [
            self.facts.get("part_rows", {}).get(part, 0) for part in self.parts
        ]
        for start in range(len(row_counts) - MERGE_AT_LEAST + 1):
            if row_counts[start] <= sum(row_counts[start + 1 :]):
                merged = merge(self._read(self.parts[start:]).unionByName(changes))
                return self._write(merged, self.parts[:start], None, metadata)
        return self.append(changes, **metadata)

    def replace_partitions(
        self, df: DataFrame, column: str, values: Iterable | None = None
    ) -> "Table":
        """Write ``df`` partitioned by a date or integer column.

        Only the partitions in ``values`` are overwritten, by default those present in ``df``.
        All other partitions keep their files.
        """
        if values is not None:
            values = list(values)
            df = df.filter(F.col(column).isin(values))
        metadata = {"schema": df.schema.jsonValue()}
        with self.new_version(metadata) as version_dir:
            df.withColumn(_PARTITION_COLUMN, F.col(column)).write.parquet(
                version_dir, partitionBy=_PARTITION_COLUMN
            )
            written = [
                name
                for name in self.files.names(version_dir)
                if name.startswith(_PARTITION_COLUMN)
            ]
            replaced = {
                *written,
                *(f"{_PARTITION_COLUMN}={value}" for value in values or ()),
            }
            retained_parts = [
                part for part in self.parts if part.rpartition("/")[2] not in replaced
            ]
            metadata["parts"] = retained_parts + [
                f"{metadata['version']}/{name}" for name in written
            ]
        return self

    def _read(self, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._fact("schema"))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{part}" for part in parts]
        )

    def _write(
        self,
        df: DataFrame,
        retained_parts: list[str],
        expected_rows: int | None,
        metadata: dict,
    ):
        part_rows = {
            part: self.facts.get("part_rows", {}).get(part, 0)
            for part in retained_parts
        }
        with self.new_version(metadata) as version_dir:
            _, metrics = materialize_with_metrics(
                lambda observed_df: observed_df.write.parquet(version_dir),
                df,
                rows=F.count("*"),
            )
            if expected_rows not in (None, metrics["rows"]):
                raise RowCountError(
                    f"{self.path}: expected {expected_rows} rows but got {metrics['rows']}"
                )
            metadata["schema"] = df.schema.jsonValue()
            metadata["parts"] = retained_parts + [metadata["version"]]
            metadata["part_rows"] = part_rows | {metadata["version"]: metrics["rows"]}
            metadata["rows_written"] = metrics["rows"]
        return self
