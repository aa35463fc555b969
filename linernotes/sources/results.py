"""JSON results at fixed paths, which any tool can read without this library.

A result is written to a staging path and then renamed into place, so its path may briefly be
missing but never holds a partial result::

    out/results/tempo_sweet_spot.json/part-00000.json    records, written by executors
    out/profiles/tempo.json                              a small single-line document
    out/_publishing/unfinished/                          in-progress or interrupted writes
    out/_publishing/superseded/                          previous versions of results
    out/_publishing/receipts/                            provenance of each result

Data written by earlier runs or other writers is never deleted. ``_publishing`` may be cleared
whenever no job is running; the next run then recomputes every result.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.sources.files import FileSystem
from linernotes.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


class ResultFolder:
    """A single-writer directory of UTF-8 JSON results, each under a relative ``name``.

    A result may be written with a ``recipe``: any JSON value that identifies its inputs, such as an
    input fingerprint and the options. Later runs use it as a cache key to skip up-to-date results.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)

    def path_of(self, name: str) -> str:
        if any(part.startswith(("_", ".")) or not part for part in name.split("/")):
            raise ValueError(f"a result cannot be named {name!r}")
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return self._files.exists(self.path_of(name))

    def rows_made_from(self, name: str, recipe) -> int | None:
        """Return the result's row count, or None if it is missing or not built from ``recipe``."""
        if not self.holds(name):
            return None
        receipt_path = self._receipt(name, recipe, self.path_of(name))
        stored_count = (
            self._files.read_text(receipt_path)
            if self._files.exists(receipt_path)
            else ""
        )
        return int(stored_count) if stored_count else None

    def write_records(self, name: str, df: DataFrame, recipe=None) -> int:
        """Write JSON Lines files with nulls kept and non-ASCII unescaped; return the row count.

        A sorted DataFrame keeps its order when the files are read in name order.
        """

        def write(path: str) -> int:
            _, metrics = materialize_with_metrics(
                lambda observed_df: observed_df.write.json(
                    path, encoding="UTF-8", ignoreNullFields=False
                ),
                df,
                rows=F.count("*"),
            )
            return metrics["rows"]

        return self._publish(name, write, recipe)

    def write_document(
        self, name: str, document: dict, recipe=None, row_count: int = 1
    ) -> int:
        """Write a small JSON document that represents ``row_count`` result rows."""

        def write(path: str) -> int:
            text = json.dumps(document, ensure_ascii=False, allow_nan=False)
            self._files.write_text(path, text + "\n")
            return row_count

        return self._publish(name, write, recipe)

    def read(self, name: str, schema=None) -> DataFrame:
        """Read a result from its published path, as an external reader would."""
        return self.spark.read.json(self.path_of(name), schema)

    def _publish(self, name: str, write: Callable[[str], int], recipe) -> int:
        target = self.path_of(name)
        unique_name = f"{uuid.uuid4().hex[:12]}-{name.replace('/', '-')}"
        staging_path = self._aside("unfinished", unique_name)
        try:
            row_count = write(staging_path)
            if recipe is not None:
                receipt_path = self._receipt(name, recipe, staging_path)
                if not self._files.exists(receipt_path):
                    self._files.write_text(receipt_path, str(row_count))
        except BaseException:
            self._files.remove(staging_path)
            raise
        if self._files.exists(target):
            self._files.rename(target, self._aside("superseded", unique_name))
        self._files.rename(staging_path, target)
        log.info("published %s", target)
        return row_count

    def _receipt(self, name: str, recipe, result_path: str) -> str:
        """Return the receipt path. Its hash covers the content, so no other result can match it."""
        is_folder = self._files.is_folder(result_path)
        content = (
            self._files.names(result_path)
            if is_folder
            else self._files.read_text(result_path)
        )
        payload = json.dumps([name, recipe, content], sort_keys=True, default=repr)
        return self._aside("receipts", hashlib.sha256(payload.encode()).hexdigest())

    def _aside(self, subdir: str, name: str) -> str:
        return f"{self.path}/_publishing/{subdir}/{name}"
