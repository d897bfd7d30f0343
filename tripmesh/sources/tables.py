"""Read Parquet inputs with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmesh import schemas
from tripmesh.sources.filesystem import HadoopDirectory
from tripmesh.sources.outputs import VersionedOutput

TABLE_SCHEMAS = {
    "legs": schemas.LEGS_SCHEMA,
    "leg_revisions": schemas.LEG_REVISIONS_SCHEMA,
    "zones": schemas.ZONES_SCHEMA,
    "boundaries": schemas.BOUNDARIES_SCHEMA,
    "leg_csv_files": schemas.LEG_CSV_FILES_SCHEMA,
    "leg_shapefiles": schemas.LEG_SHAPEFILES_SCHEMA,
    "zone_shapefiles": schemas.ZONE_SHAPEFILES_SCHEMA,
    "layer_shapefiles": schemas.LAYER_SHAPEFILES_SCHEMA,
    "od_archive": schemas.OD_ARCHIVE_SCHEMA,
    "matrix_archive": schemas.MATRIX_ARCHIVE_SCHEMA,
}

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet without schema inference. Geometry is assumed to be in EPSG:4326."""
    df = spark.read.schema(schema).parquet(path)
    return schemas.with_srid(df) if schemas.GEOMETRY in schema else df


def read_validated_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Validate the stored columns against the expected schema, then read the table with `read_table`.

    Spark fills columns missing from the files with nulls, which would be mistaken for unmatched legs.
    If the path is another job's versioned output, its current version is read.
    """
    versioned_output = VersionedOutput(spark, path)
    path = versioned_output.folder() if versioned_output.exists() else path
    stored_df = spark.read.parquet(path)
    expected_schema = StructType.fromDDL(schema)
    schemas.require_columns(stored_df.columns, tuple(expected_schema.names), path)
    stored_types = {name.lower(): dtype for name, dtype in stored_df.dtypes}
    for field in expected_schema:
        if stored_types[field.name] != field.dataType.simpleString():
            raise schemas.SchemaError(
                f"{path}: {field.name} is {stored_types[field.name]}, not {field.dataType.simpleString()}"
            )
    if "geometry" in stored_df.columns:
        schemas.require_wgs84(stored_df)
    return read_table(spark, path, schema)


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each input table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning by its first column if too small to use every core."""
        df = self[name]
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            HadoopDirectory(self.spark, self.path(name)).size()
            < num_cores * _MIN_SPLIT_BYTES
        ):
            return df.repartition(num_cores, df.columns[0])
        return df
