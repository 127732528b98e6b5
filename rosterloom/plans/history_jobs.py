"""Staging-history and identity reports over a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from rosterloom.operators import history, identity
from rosterloom.operators.accounts import amounts_left_out, client_month_account
from rosterloom.operators.cleaning import clean_history, differing_copies
from rosterloom.operators.corrections import corrections_due
from rosterloom.operators.cover import claims_against_cover
from rosterloom.operators.directory import member_directory
from rosterloom.operators.pseudonyms import pseudonymize_errors, pseudonymize_staging
from rosterloom.plans.corrections import write_by_client
from rosterloom.plans.store import new_store_root
from rosterloom.sources.tables import SHEET_ROWS, STAGED_UPLOADS, UPLOAD_AUDIT, UPLOAD_ERRORS, read_table


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGED_UPLOADS)


def run_employee_latest_record(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_records(_staged(spark, folder))


def run_employee_history_scd(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_scd(_staged(spark, folder))


def run_roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.roster_changes(_staged(spark, folder))


def run_active_cover_on_date(spark: SparkSession, folder: str) -> DataFrame:
    return history.active_cover_on_date(_staged(spark, folder))


def run_cover_expiring_within(spark: SparkSession, folder: str) -> DataFrame:
    return history.cover_expiring_within(_staged(spark, folder))


def run_headcount_by_client_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.headcount_by_client_month(_staged(spark, folder))


def run_upload_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.upload_gaps(_staged(spark, folder))


def run_cover_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return identity.cover_overlap_conflicts(_staged(spark, folder))


def run_cnic_shared_by_employees(spark: SparkSession, folder: str) -> DataFrame:
    return identity.cnic_shared_by_employees(_staged(spark, folder))


def run_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return identity.identity_conflicts(_staged(spark, folder))


def run_placeholder_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return identity.placeholder_identifiers(_staged(spark, folder))


def run_fuzzy_duplicate_employees(spark: SparkSession, folder: str) -> DataFrame:
    return identity.fuzzy_duplicate_employees(_staged(spark, folder))


def run_employee_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return identity.employee_transfers(_staged(spark, folder))


def run_person_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.person_clusters(_staged(spark, folder))


def run_staging_vs_incoming_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every loadable roster file against its client's latest staged records."""
    from rosterloom.operators import roster

    sr = read_table(spark, folder, SHEET_ROWS)
    loadable = roster.file_checks(sr).where("status = 'LOADED'").select("file_name")
    rows = roster.employee_data_rows(sr, roster.employee_sheets(sr)).join(loadable, "file_name", "left_semi")
    return history.staging_vs_incoming_changes(roster.staged_projection(rows), _staged(spark, folder))


def run_claims_against_cover(spark: SparkSession, folder: str) -> DataFrame:
    return claims_against_cover(read_table(spark, folder, SHEET_ROWS), _staged(spark, folder))


def run_corrections_due(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected employees, written to one folder per client."""
    due = corrections_due(_staged(spark, folder), read_table(spark, folder, UPLOAD_AUDIT), read_table(spark, folder, UPLOAD_ERRORS))
    return write_by_client(due, new_store_root(spark, "corrections"))


def run_clean_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned staging, audit and error tables and a report of copies that differ; returns the staging table as written."""
    clean = clean_history(_staged(spark, folder), read_table(spark, folder, UPLOAD_AUDIT), read_table(spark, folder, UPLOAD_ERRORS))
    root = new_store_root(spark, "clean-history")
    clean.staging.write.parquet(f"{root}/{STAGED_UPLOADS}.parquet")
    staging = read_table(spark, root, STAGED_UPLOADS)
    clean.audit.write.parquet(f"{root}/{UPLOAD_AUDIT}.parquet")
    clean.errors.write.parquet(f"{root}/{UPLOAD_ERRORS}.parquet")
    differing_copies(staging).write.parquet(f"{root}/differing_copies.parquet")
    return staging


def run_member_directory(spark: SparkSession, folder: str) -> DataFrame:
    return member_directory(_staged(spark, folder))


def run_client_month_account(spark: SparkSession, folder: str) -> DataFrame:
    """The account per client and month; a report of amounts without a date or a needed column is written beside it."""
    sheet_rows = read_table(spark, folder, SHEET_ROWS)
    root = new_store_root(spark, "accounts")
    amounts_left_out(sheet_rows).write.parquet(f"{root}/amounts_left_out.parquet")
    client_month_account(sheet_rows, _staged(spark, folder)).write.parquet(f"{root}/client_month_account.parquet")
    return read_table(spark, root, "client_month_account")


def run_pseudonymize_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write staging, audit and error tables without personal data; returns the staging table as written.

    The environment variable PSEUDONYM_SECRET holds the secret. Without it a new one
    is drawn and forgotten, so later releases can't be linked to this one.
    """
    secret = os.environ.get("PSEUDONYM_SECRET", "").encode() or secrets.token_bytes(32)
    root = new_store_root(spark, "released-history")
    pseudonymize_staging(_staged(spark, folder), secret).write.parquet(f"{root}/{STAGED_UPLOADS}.parquet")
    pseudonymize_errors(read_table(spark, folder, UPLOAD_ERRORS), secret).write.parquet(f"{root}/{UPLOAD_ERRORS}.parquet")
    read_table(spark, folder, UPLOAD_AUDIT).drop("message").write.parquet(f"{root}/{UPLOAD_AUDIT}.parquet")
    return read_table(spark, root, STAGED_UPLOADS)
