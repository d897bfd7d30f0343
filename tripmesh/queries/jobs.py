"""End-to-end jobs that write OD tables and matrices or update stored ones."""

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators.ordering import cut_points
from tripmesh.plans.migration import change_zoning
from tripmesh.plans.od_job import OdJob
from tripmesh.plans.stores import MatrixStore, OdStore
from tripmesh.queries.inputs import Study
from tripmesh.session import run_concurrently, work_folder
from tripmesh.sources import shapefiles
from tripmesh.sources.delivery import Delivery


def od_job_int_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the OD table and matrix of legs within the city; return the matrix file's non-zero cells."""
    return _run_flow(Study(spark, data_dir), "int_int")


def od_job_int_ext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the OD table and matrix of legs leaving the city; return the matrix file's non-zero cells."""
    return _run_flow(Study(spark, data_dir), "int_ext")


def od_job_ext_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the OD table and matrix of legs entering the city; return the matrix file's non-zero cells."""
    return _run_flow(Study(spark, data_dir), "ext_int")


def od_job_all_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three flows and return a reconciliation summary covering every leg."""
    study = Study(spark, data_dir)
    job = OdJob(spark, work_folder(spark, "od_job"))
    return job.run_on_table(study.path("legs"), study.path("zones")).drop("elapsed_s")


def od_job_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all flows on the delivered CSV files; return the matrix cells with the first row counted in each."""
    study = Study(spark, data_dir)
    job = OdJob(spark, work_folder(spark, "od_job"))
    job.run_on_csv_files(study.csv_delivery(), study.path("zones"))
    return job.written_cells()


def od_job_from_plain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all flows using only raw files (leg CSVs and zone shapefiles); return the matrix cells."""
    study = Study(spark, data_dir)
    job = OdJob(spark, work_folder(spark, "od_job"))
    job.run_on_csv_files(
        *run_concurrently(spark, study.csv_delivery, study.layer_delivery)
    )
    return job.written_cells()


def od_job_from_leg_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all flows on the delivered leg shapefiles; return the written OD tables."""
    study = Study(spark, data_dir)
    job = OdJob(spark, work_folder(spark, "od_job"))
    delivery_dir = work_folder(spark, "delivery")
    shapefiles.unpack_files(study["leg_shapefiles"], delivery_dir)
    job.run_on_shapefiles(Delivery.in_folder(spark, delivery_dir), study.path("zones"))
    return job.written_tables()


def od_job_zoning_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the OD tables, migrate them to the revised zoning, and report how trip ends map from old to new zones."""
    study = Study(spark, data_dir)
    baseline_job = OdJob(spark, work_folder(spark, "od_job"))
    _, zone_delivery = run_concurrently(
        spark,
        lambda: baseline_job.run_on_table(study.path("legs"), study.path("zones")),
        study.layer_delivery,
    )
    table_paths = {
        flow: baseline_job.files(flow).od_table for flow in baseline_job.flows
    }
    return change_zoning(
        spark, table_paths, zone_delivery, work_folder(spark, "rezoned_od_job")
    )


def od_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the OD rows of all legs, apply updates, inserts and deletes, and return the stored table."""
    study = Study(spark, data_dir)
    store = OdStore(spark, work_folder(spark, "od_store"), study.index())
    store.create(study.spread("legs"))
    store.revise(study["legs"], study["leg_revisions"])
    return store.rows()


def od_matrix_revision_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matrix, apply the leg revisions, and return the cells that changed."""
    study = Study(spark, data_dir)
    store = MatrixStore(spark, work_folder(spark, "matrix_store"), study.index())
    store.backfill(study.spread("legs"))
    return store.revise(study["legs"], study["leg_revisions"])


def od_matrix_daily_backfill(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Backfill a store of daily matrices in incremental loads and return its manifest."""
    study = Study(spark, data_dir)
    store = MatrixStore(spark, work_folder(spark, "matrix_store"), study.index())
    store.backfill(study.spread("legs"), cut_points(study["legs"], "arrival_no", loads))
    return store.manifest()


def _run_flow(study: Study, flow: str) -> DataFrame:
    job = OdJob(study.spark, work_folder(study.spark, "od_job"), [flow])
    job.run_on_table(study.path("legs"), study.path("zones"))
    return job.written_matrix(flow)
