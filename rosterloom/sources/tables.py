"""The tables a deployment keeps, read by name from a folder of Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHEET_ROWS = "sheet_rows"
FILE_ARRIVALS = "file_arrivals"
STAGED_UPLOADS = "staged_uploads"
UPLOAD_AUDIT = "upload_audit"
UPLOAD_ERRORS = "upload_errors"

STAGING_DDL = (
    "upload_id bigint, client_code string, emp_code string, emp_name string, cnic string, "
    "passport_no string, dob date, gender string, mobile_no string, email string, join_date date, "
    "ins_start_date date, ins_end_date date, src_file string, src_row bigint"
)
ERRORS_DDL = "upload_id bigint, src_row bigint, emp_code string, rule_code string"
AUDIT_DDL = (
    "upload_id bigint, client_code string, file_name string, status string, "
    "started_ts timestamp_ntz, finished_ts timestamp_ntz, message string"
)
ARRIVALS_DDL = (
    "file_name string, inbox string, byte_size bigint, received_ts timestamp_ntz, "
    "logged_ts timestamp_ntz, sender_note string"
)
SHEET_ROWS_DDL = (
    "file_name string, inbox string, sheet_idx int, sheet_name string, src_row bigint, "
    "cells array<struct<kind:string,value:string>>"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
