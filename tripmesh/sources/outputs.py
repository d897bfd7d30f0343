"""Versioned outputs with atomic commits.

Every write goes to a new directory (`v000001`, `v000002`, ...) and becomes visible only once its commit file,
such as `v000002.json`, exists next to it. An interrupted job therefore leaves the last committed version readable,
and a rerun supersedes that version without modifying it. Nothing is deleted: `superseded` lists the directories
that can be expired. Each output supports only one writer at a time.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tripmesh.functions.sql import extend, create_local_df, summarize
from tripmesh.operators.lookup import salted_join
from tripmesh.session import run_concurrently
from tripmesh.sources.filesystem import HadoopDirectory

MAX_BROADCAST_KEYS = 5_000_000
MAX_DELTAS = 32

_VERSION_ENTRY_PATTERN = re.compile(r"v(\d+)(\.json)?")
_HAS_REASON = "reason IS NOT NULL"


def _version(number: int) -> str:
    return f"v{number:06d}"


class VersionedOutput:
    """An output that each run replaces in full by committing a new version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = HadoopDirectory(spark, path)
        self._last_seen = 0

    @contextmanager
    def publish(self, note: dict | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it with `note` as metadata if the block succeeds."""
        existing_versions = (
            [self._last_seen]
            if self._is_unchanged()
            else [int(entry[1]) for entry in self._entries()]
        )
        next_version = max(existing_versions, default=0) + 1
        yield f"{self._root.path}/{_version(next_version)}"
        self._root.create_text(f"{_version(next_version)}.json", json.dumps(note or {}))
        self._last_seen = next_version

    def folder(self) -> str:
        """Return the directory of the current version."""
        if not (current_version := self._current()):
            raise FileNotFoundError(f"{self._root.path} has no finished version")
        return f"{self._root.path}/{_version(current_version)}"

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current() > 0

    def note(self) -> dict:
        """Return the current version's commit metadata, or an empty dict if nothing has been committed."""
        current_version = self._current()
        return (
            json.loads(self._root.read_text(f"{_version(current_version)}.json"))
            if current_version
            else {}
        )

    def superseded(self) -> list[str]:
        """List the older version directories, committed or abandoned, that the current version does not reference."""
        current_version = self._current()
        older_versions = {
            entry[0]
            for entry in self._entries()
            if not entry[2] and int(entry[1]) < current_version
        }
        return [
            f"{self._root.path}/{name}"
            for name in sorted(older_versions - self._in_use())
        ]

    def _in_use(self) -> set[str]:
        """Return the referenced versions. Uses commit metadata, so it is correct whichever class opened the output."""
        note = self.note()
        if note.get("cumulative"):
            return set(self._finished())
        return {
            *note.get("partitions", {}).values(),
            *note.get("attachments", {}).values(),
            *note.get("layers", {}),
        }

    def _current(self) -> int:
        """Return the current version number, or 0 if there is none. The directory is relisted only if it changed."""
        if not self._is_unchanged():
            self._last_seen = max(
                (int(entry[1]) for entry in self._entries() if entry[2]), default=0
            )
        return self._last_seen

    def _is_unchanged(self) -> bool:
        """Return whether no version was started after the last seen commit. Relies on consecutive version numbers."""
        next_version = _version(self._last_seen + 1)
        return self._last_seen > 0 and not (
            self._root.has(next_version) or self._root.has(f"{next_version}.json")
        )

    def _entries(self) -> list[re.Match]:
        return sorted(
            filter(None, map(_VERSION_ENTRY_PATTERN.fullmatch, self._root.names("v"))),
            key=lambda entry: int(entry[1]),
        )

    def _finished(self) -> list[str]:
        return [f"v{entry[1]}" for entry in self._entries() if entry[2]]

    def _read(self, folders: Sequence[str], schema: str) -> DataFrame:
        return read_parquet_dirs(
            self.spark, [f"{self._root.path}/{folder}" for folder in folders], schema
        )


class AppendOnlyTable(VersionedOutput):
    """An append-only table whose writes are idempotent by step number."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def append(self, rows: DataFrame, step: int) -> None:
        """Append rows, unless this step or a later one is already committed."""
        if step > self.note().get("step", -1):
            with self.publish({"step": step, "cumulative": True}) as version_dir:
                rows.write.parquet(version_dir)

    def read(self) -> DataFrame:
        """Read the rows of all committed steps."""
        return self._read(self._finished(), self.schema)


class MergeOnReadTable(VersionedOutput):
    """A table in which an upsert writes only the changed keys, as a delta that supersedes their older rows.

    The commit metadata lists the base and deltas with their row counts. Deltas are compacted into one when there are
    too many, and into the base once they have more rows than it. This keeps reads cheap and write amplification low.

    Args:
        key: An integer column. It need not be unique, and rows with a null key are never replaced.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        super().__init__(spark, path)
        self.schema, self.key = schema, key

    def read(self) -> DataFrame:
        """Read the current rows by merging the base with its deltas."""
        layers = self._layers()
        return self._newest(list(layers), list(layers)[1:])

    def replace(self, rows: DataFrame) -> None:
        """Atomically upsert `rows`, replacing all existing rows with the same keys."""
        self._write(rows, list(self._layers()))
        (base_version, base_row_count), *deltas = self._layers().items()
        if sum(count for _, count in deltas) > base_row_count:
            self._write(self.read(), [])
        elif len(deltas) > MAX_DELTAS:
            self._write(
                self._newest(list(dict(deltas)), list(dict(deltas))), [base_version]
            )

    def _layers(self) -> dict[str, int]:
        return self.note().get("layers", {})

    def _newest(self, versions: Sequence[str], deltas: Sequence[str]) -> DataFrame:
        """Return the rows in `versions` that are not superseded by a later version in `deltas`."""
        rows_df, deltas_df = (
            self._read(version_names, f"{self.schema}, _version int")
            for version_names in (versions, deltas)
        )
        if not deltas:
            return rows_df.drop("_version")
        latest_versions_df = summarize(deltas_df, [self.key], _latest="max(_version)")
        row_counts = self._layers()
        if sum(row_counts[version] for version in deltas) <= MAX_BROADCAST_KEYS:
            joined_df = rows_df.join(broadcast(latest_versions_df), self.key, "left")
        else:
            joined_df = salted_join(rows_df, latest_versions_df, [self.key], "left")
        return joined_df.filter("_latest IS NULL OR _version = _latest").select(
            *rows_df.columns[:-1]
        )

    def _write(self, rows: DataFrame, retained_versions: Sequence[str]) -> None:
        layers = {
            version: count
            for version, count in self._layers().items()
            if version in retained_versions
        }
        with self.publish({"layers": layers}) as version_dir:
            version = version_dir.rpartition("/")[2]
            extend(rows, _version=str(int(version[1:]))).write.parquet(version_dir)
            layers[version] = self._read([version], self.schema).count()


class PartitionedTable(VersionedOutput):
    """A table whose partitions are overwritten independently. The commit metadata maps each partition to its version.

    Args:
        partition: SQL expression for a row's partition name, which may contain letters, digits, '-' and '_'.
        settings: Configuration that affects the stored rows, and so must not change after the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str, **settings
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self._settings = settings
        self._partition = f"string({partition})"
        stored_settings = self.note().get("settings", settings)
        if stored_settings != settings:
            raise ValueError(
                f"{path} was written with {stored_settings}, not {settings}"
            )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that `rows` belong to."""
        return [
            row.part
            for row in rows.selectExpr(f"{self._partition} AS part")
            .distinct()
            .collect()
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        partition_versions = self.note().get("partitions", {})
        selected_partitions = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & set(partitions)
        )
        return self._read(
            [
                f"{partition_versions[name]}/rows/part={name}"
                for name in sorted(selected_partitions)
            ],
            self.schema,
        )

    def read_attachment(self, name: str, schema: str) -> DataFrame:
        """Read the latest side table attached under `name`, or return an empty DataFrame if there is none."""
        version = self.note().get("attachments", {}).get(name)
        return self._read([f"{version}/{name}"] if version else [], schema)

    def replace(
        self,
        partitions: Sequence[str],
        rows: DataFrame,
        attachments: Mapping[str, DataFrame] | None = None,
        **progress,
    ) -> None:
        """Overwrite the given partitions with `rows`, replace side tables and record progress in one atomic commit."""
        note = {
            "partitions": {},
            "attachments": {},
            "settings": self._settings,
            **self.note(),
            **progress,
        }
        attachments = attachments or {}
        # Rebalancing writes each small partition to a single file and splits large partitions across tasks.
        rebalanced_df = extend(rows, part=self._partition).hint("rebalance", "part")
        with self.publish(note) as version_dir:
            run_concurrently(
                self.spark,
                partial(
                    rebalanced_df.write.parquet,
                    f"{version_dir}/rows",
                    partitionBy="part",
                ),
                *(
                    partial(df.write.parquet, f"{version_dir}/{name}")
                    for name, df in attachments.items()
                ),
            )
            version = version_dir.rpartition("/")[2]
            written_partitions = (
                name.removeprefix("part=")
                for name in HadoopDirectory(self.spark, f"{version_dir}/rows").names(
                    "part="
                )
            )
            for name in partitions:
                note["partitions"].pop(name, None)
            note["partitions"] |= dict.fromkeys(written_partitions, version)
            note["attachments"] |= dict.fromkeys(attachments, version)


def read_parquet_dirs(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if none are given."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_local_df(spark, [], schema)
    )


def publish_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    note: dict | None = None,
    **options,
) -> DataFrame:
    """Publish rows as a new Parquet version, passing `options` to the writer, and read them back."""
    with VersionedOutput(rows.sparkSession, path).publish(note) as version_dir:
        rows.write.options(**options).parquet(version_dir, partitionBy=partition_by)
    published_df = rows.sparkSession.read.schema(rows.schema).parquet(version_dir)
    return published_df.select(*rows.columns) if partition_by else published_df


def with_outcome(rows: DataFrame, quarantine_condition: str = _HAS_REASON) -> DataFrame:
    """Add an `outcome` column: 'quarantined' where the condition is true, otherwise 'accepted'."""
    return extend(
        rows, outcome=f"IF({quarantine_condition}, 'quarantined', 'accepted')"
    )


def publish_with_quarantine(
    rows: DataFrame, path: str, quarantine_condition: str = _HAS_REASON
) -> DataFrame:
    """Publish rows to the `outcome=accepted` and `outcome=quarantined` partitions in one pass, and read them back."""
    return publish_table(with_outcome(rows, quarantine_condition), path, "outcome")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows from the output of `publish_with_quarantine`."""
    return df.filter("outcome = 'accepted'").drop("outcome", "reason")
