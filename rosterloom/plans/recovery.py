"""Re-running and finishing uploads without doubling any rows.

``retry_upload`` replaces one upload's staged, error and audit rows, wherever
they came from. ``resume_incomplete_uploads`` runs the processing step for
uploads that never got a DONE audit row and adds their error and audit rows, so
a second run finds nothing left to do. Both commit last: a run that stops
before leaves the uploads as they were.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.operators.processing import process_upload
from rosterloom.operators.roster import LOADED, STAGING_COLUMNS, file_checks, stage_loaded_files
from rosterloom.plans.store import UploadStore, new_load_id, stamp_done
from rosterloom.session import materialize

AUDIT_COLUMNS = ["upload_id", "client_code", "file_name", "total_rows", "accepted_rows", "rejected_rows"]


def retry_upload(spark: SparkSession, sheet_rows: DataFrame, store: UploadStore, file_name: str,
                 upload_id: int) -> DataFrame:
    """Stage ``file_name`` under ``upload_id``, replacing that upload's rows
    in staging, errors and audit and no other upload's. Returns the staged rows
    of the upload as written. A file that is unknown or fails a check is an
    error and changes nothing."""
    started = _dt.datetime.now()
    rows = sheet_rows.where(F.col("file_name") == file_name)
    check = file_checks(rows).first()
    if check is None or check.status != LOADED:
        raise ValueError(f"{file_name} can't be loaded: {check.status if check else 'no such roster file'}")
    files = spark.createDataFrame([(file_name, int(upload_id))], "file_name string, upload_id bigint")
    load_id = new_load_id()
    staged = store.write(stage_loaded_files(rows, files), "staging", load_id)
    audit, errors = process_upload(staged)
    store.write(errors, "errors", load_id)
    store.write(stamp_done(audit, started), "audit", load_id)
    store.commit(files, load_id)
    return staged


def incomplete_uploads(staged: DataFrame, audit: DataFrame) -> DataFrame:
    """Upload ids staged without any DONE audit row."""
    done = audit.where(F.col("status") == "DONE").select("upload_id").distinct()
    return staged.select("upload_id").distinct().join(done, "upload_id", "left_anti")


def resume_incomplete_uploads(spark: SparkSession, store: UploadStore) -> DataFrame:
    """Process every incomplete upload; add its error rows and a DONE audit row. Returns the audit values of the resumed uploads."""
    started = _dt.datetime.now()
    staged = store.staging(spark)
    todo = incomplete_uploads(staged, store.audit(spark)).transform(materialize)
    if todo.limit(1).count() == 0:
        return spark.createDataFrame([], "upload_id bigint, client_code string, file_name string, "
                                         "total_rows bigint, accepted_rows bigint, rejected_rows bigint")
    rows = staged.join(todo, "upload_id", "left_semi")
    audit, errors = process_upload(rows)
    load_id = new_load_id()
    store.write(errors, "errors", load_id)
    done = store.write(stamp_done(audit, started), "audit", load_id)
    store.commit(todo, load_id, replaces=False)
    return done.select(*AUDIT_COLUMNS)
