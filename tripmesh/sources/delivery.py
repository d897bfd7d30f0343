"""Resolve the paths, names and flow or layer of delivered input files."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmesh.functions.sql import extend, literal
from tripmesh.schemas import FLOWS, LAYERS
from tripmesh.session import get_parallelism
from tripmesh.sources.filesystem import HadoopDirectory, escape_glob, write_files

SHAPEFILE_EXTENSIONS = ("shp", "shx", "dbf", "prj", "cpg")

_FILE_NAME_MAPPING_PATH = "_names/table"
_URI_SCHEME_PATTERN = r"^[\w+.-]+:/+"


def normalized_path_sql(uri: str = "_metadata.file_path") -> str:
    """Return a SQL expression that normalizes a file URI to a path by URL-decoding it and stripping the scheme."""
    return f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), r'{_URI_SCHEME_PATTERN}', '/')"


def case_insensitive_glob(extensions: Sequence[str]) -> str:
    """Return a glob pattern that matches the given extensions case-insensitively."""
    return (
        "{"
        + ",".join(
            "".join(f"[{letter}{letter.upper()}]" for letter in ext)
            for ext in extensions
        )
        + "}"
    )


@dataclass(frozen=True)
class Delivery:
    """Input files and directories grouped by flow or zone layer. Files are deduplicated within each flow.

    Directories are read recursively, and a `.shp` path includes the shapefile's sidecar files. Spark treats names
    starting with `_` or `.` as hidden, so passing such a file explicitly raises an error.
    """

    spark: SparkSession
    paths: Mapping[str | None, Sequence[str]]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Delivery":
        """Create a delivery from all files under a directory.

        A file's flow or layer comes from an ancestor directory named after one, falling back to its parent directory.
        """
        return cls(spark, {None: [folder]})

    @classmethod
    def in_subfolders(
        cls, spark: SparkSession, folder: str, names: Sequence[str]
    ) -> "Delivery":
        """Create a delivery from the subdirectories named after the given flows or layers, skipping missing ones."""
        return cls(
            spark,
            {
                name: [f"{folder}/{name}"]
                for name in names
                if HadoopDirectory(spark, f"{folder}/{name}").exists()
            },
        )

    def patterns(self) -> list[str]:
        """Return deduplicated glob patterns so that a Spark reader loads each file once."""
        return sorted(
            {self._pattern(path) for paths in self.paths.values() for path in paths}
        )

    def files(self) -> DataFrame:
        """List the `path`, `flow` and `file_name` of all files, including empty files that scans skip."""
        file_entries = [
            (uri, flow)
            for flow, paths in self.paths.items()
            for uri in self.spark.read.text(
                [*map(self._pattern, paths)], recursiveFileLookup=True
            ).inputFiles()
        ]
        table = pa.Table.from_struct_array(
            pa.array(file_entries, pa.struct({"uri": pa.string(), "flow": pa.string()}))
        )
        return self.with_names(
            self.spark.createDataFrame(table).selectExpr(
                f"{normalized_path_sql('uri')} AS path", "flow"
            )
        )

    def with_names(self, files: DataFrame) -> DataFrame:
        """Add `file_name` to a batch or streaming DataFrame with a `path`, plus `flow` for a single-directory delivery.

        The name is the full path or, for a single-directory delivery, the path relative to `<folder>/<flow>/`.
        Original names are restored for files written by `write_delivery`.
        """
        named_df = extend(files, file_name="path")
        if None in self.paths:
            root = re.sub(
                _URI_SCHEME_PATTERN,
                "/",
                HadoopDirectory(self.spark, self.paths[None][0]).qualified_path(),
            )
            rel_path = f"coalesce(nullif(substr(path, {len(root) + 2}), ''), split_part(path, '/', -1))"
            known_flow = f"nullif(regexp_extract({rel_path}, '(?:^|/)({'|'.join((*FLOWS, *LAYERS))})/', 1), '')"
            flow_df = extend(
                files, flow=f"coalesce({known_flow}, split_part(path, '/', -2))"
            )
            named_df = extend(
                flow_df,
                file_name=f"substr({rel_path}, IF(startswith({rel_path}, flow || '/'), length(flow) + 2, 1))",
            )

        folders = {path.rstrip("/") for paths in self.paths.values() for path in paths}
        mapping_paths = {
            f"{folder}/{_FILE_NAME_MAPPING_PATH}"
            for path in folders
            for folder in (path, path.rpartition("/")[0] or ".")
        }
        if not (
            mapping_paths := [
                path
                for path in mapping_paths
                if HadoopDirectory(self.spark, path).exists()
            ]
        ):
            return named_df
        mapping_df = (
            self.spark.read.schema("stem string, original string")
            .parquet(*mapping_paths)
            .distinct()
        )
        joined_df = extend(
            named_df, stem=r"regexp_extract(path, '/([0-9a-f]{64})[^/]*$', 1)"
        ).join(mapping_df, "stem", "left")
        original_name = (
            "coalesce(original || substring_index(path, stem, -1), file_name)"
        )
        return extend(joined_df, file_name=original_name).select(*named_df.columns)

    def fingerprint(self) -> list:
        """Return a fingerprint for detecting changes to the files."""
        return [
            [flow, HadoopDirectory(self.spark, path).fingerprint()]
            for flow, paths in self.paths.items()
            for path in paths
        ]

    def _pattern(self, path: str) -> str:
        if HadoopDirectory(self.spark, path).exists():
            return escape_glob(path)
        if path.rpartition("/")[2].startswith(("_", ".")):
            raise ValueError(
                f"Spark cannot read {path}, as its name marks it as hidden"
            )
        if path.lower().endswith(".shp"):
            return escape_glob(path[:-3]) + case_insensitive_glob(SHAPEFILE_EXTENSIONS)
        return escape_glob(path)


def write_delivery(
    files: DataFrame, subfolder_col: str, content_exprs: Mapping[str, str], folder: str
) -> int:
    """Write a table of file contents to a new delivery directory and return the number of files written.

    Files are named by the SHA-256 hash of their `file_name`, so any name is safe. A table mapping hashes to the
    original names is written alongside them.

    Args:
        subfolder_col: The column holding each file's flow or layer.
        content_exprs: Maps each file name suffix to a SQL expression for the file's bytes. Null values are skipped.
    """
    hashed_df = extend(files, stem="sha2(file_name, 256)")
    stack_args = ", ".join(
        f"stem || {literal(suffix)}, binary({expr})"
        for suffix, expr in content_exprs.items()
    )
    contents_df = hashed_df.repartition(
        get_parallelism(files.sparkSession), "stem"
    ).selectExpr(
        f"{subfolder_col} AS subfolder",
        f"stack({len(content_exprs)}, {stack_args}) AS (file_name, content)",
    )
    num_files = write_files(contents_df.filter("content IS NOT NULL"), folder)
    hashed_df.selectExpr("stem", "file_name AS original").write.parquet(
        f"{folder}/{_FILE_NAME_MAPPING_PATH}"
    )
    return num_files
