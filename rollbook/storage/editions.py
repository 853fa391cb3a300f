"""Immutable dataset versions (editions): updates never overwrite or delete existing data.

Each write goes to a new directory and is committed only once a small numbered manifest lists it.
A job that fails midway leaves the last committed version readable, and history is retained.
Each path should have only one writer at a time.

    <path>/_manifests/00000002.json
    <path>/edition-00000001-5f0c9a1e/...
    <path>/edition-00000002-b71d03c4/...
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.plans.workspace import escaped
from rollbook.storage.filesystem import Location


@dataclass(frozen=True)
class TableVersion:
    """A version's directory name and the metadata recorded by its writer."""

    name: str
    notes: dict[str, Any] = field(default_factory=dict)


class EditionLog:
    """The commit log of a dataset, as of its latest manifest.

    `live` lists the versions that make up the dataset, oldest first. `done` records completed units
    of work, such as batches or years, so that a restarted job can skip them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        latest = Location(spark, f"{escaped(self.path)}/_manifests/*.json").last_match()
        manifest = json.loads(latest.read_text()) if latest else {}
        self.number: int = manifest.get("number", 0)
        self.live = [TableVersion(**entry) for entry in manifest.get("live", [])]
        self.done: dict[str, Any] = manifest.get("done", {})

    def draft(self, **metadata: Any) -> TableVersion:
        """Create a uniquely named version to be written and then committed."""
        return TableVersion(
            f"edition-{self.number + 1:08d}-{uuid.uuid4().hex[:8]}", metadata
        )

    def folder(self, version: TableVersion) -> str:
        """Return the directory containing a version's files."""
        return f"{self.path}/{version.name}"

    def commit(
        self, live: Sequence[TableVersion], done: Mapping[str, Any] | None = None
    ) -> None:
        """Commit `live` as the current versions and add `done` to the completed units of work."""
        number = self.number + 1
        completed = {**self.done, **(done or {})}
        manifest = {
            "number": number,
            "live": [asdict(entry) for entry in live],
            "done": completed,
        }
        target = Location(self.spark, f"{self.path}/_manifests/{number:08d}.json")
        target.create_text(json.dumps(manifest))
        self.number, self.live, self.done = number, list(live), completed


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an output directory and commit it as the current version at `path` if the block succeeds."""
    log = EditionLog(spark, path)
    version = log.draft()
    yield log.folder(version)
    log.commit([version])


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version at `path`."""
    log = EditionLog(spark, path)
    if not log.live:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return log.folder(log.live[-1])


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet directories, which may be empty, with an explicit schema."""
    return spark.read.schema(schema).parquet(*map(escaped, paths))
