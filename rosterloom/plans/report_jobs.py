"""Arrival, upload-bookkeeping, cell-quality and import reports over a
folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.operators import arrivals, imports, quality, uploads
from rosterloom.plans.imports import import_workbooks
from rosterloom.plans.store import new_store_root
from rosterloom.sources.tables import (
    FILE_ARRIVALS, SHEET_ROWS, STAGED_UPLOADS, UPLOAD_AUDIT, UPLOAD_ERRORS, read_table,
)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_arrival_files(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.arrival_files(_t(spark, folder, FILE_ARRIVALS))


def run_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.unreadable_files(_t(spark, folder, FILE_ARRIVALS), _t(spark, folder, SHEET_ROWS))


def run_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.late_arrivals(_t(spark, folder, FILE_ARRIVALS))


def run_loaded_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.loaded_row_count(_t(spark, folder, STAGED_UPLOADS))


def run_audit_for_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of the smallest audited upload id."""
    audit = _t(spark, folder, UPLOAD_AUDIT)
    first = audit.agg(F.min("upload_id")).first()[0]
    return uploads.audit_for_upload(audit, first if first is not None else -1)


def run_errors_for_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Error rows of the upload with the most error rows (smallest id on ties)."""
    errors = _t(spark, folder, UPLOAD_ERRORS)
    top = errors.groupBy("upload_id").count().orderBy(F.desc("count"), "upload_id").first()
    return uploads.errors_for_upload(errors, top["upload_id"] if top else -1)


def run_upload_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_reconciliation(
        _t(spark, folder, STAGED_UPLOADS), _t(spark, folder, UPLOAD_AUDIT), _t(spark, folder, UPLOAD_ERRORS))


def run_rule_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.rule_failure_summary(_t(spark, folder, UPLOAD_ERRORS), _t(spark, folder, STAGED_UPLOADS))


def run_repeated_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.repeated_file_loads(_t(spark, folder, STAGED_UPLOADS))


def run_upload_size_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_size_anomalies(_t(spark, folder, STAGED_UPLOADS))


def run_null_rate_by_upload(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.null_rate_by_upload(_t(spark, folder, STAGED_UPLOADS))


def run_cover_length_check(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.cover_length_check(_t(spark, folder, STAGED_UPLOADS))


def run_approx_distinct_cnic_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.approx_distinct_cnic_per_client(_t(spark, folder, STAGED_UPLOADS))


def run_approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.approx_age_quantiles(_t(spark, folder, STAGED_UPLOADS))


def run_review_sample_per_upload(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.review_sample_per_upload(_t(spark, folder, STAGED_UPLOADS))


def run_oversize_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.oversize_values(_t(spark, folder, SHEET_ROWS))


def run_error_cells_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.error_cells_report(_t(spark, folder, SHEET_ROWS))


def run_date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_format_profile(_t(spark, folder, SHEET_ROWS))


def run_date_order_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_order_by_file(_t(spark, folder, SHEET_ROWS))


def run_infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return imports.infer_column_types(_t(spark, folder, SHEET_ROWS))


def run_map_storage_types(spark: SparkSession, folder: str) -> DataFrame:
    return imports.map_storage_types(_t(spark, folder, SHEET_ROWS))


def run_import_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return import_workbooks(spark, _t(spark, folder, SHEET_ROWS), new_store_root(spark, "import-warehouse"))
