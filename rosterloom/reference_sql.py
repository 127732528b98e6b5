"""Reference SQL: plain SQL statements, kept beside the jobs they describe,
that state what a report returns over the tables registered as views by
name (sheet_rows, file_arrivals, staged_uploads, upload_audit,
upload_errors). They serve as executable specifications in tests."""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def sql_text(relative_path: str) -> str:
    """Text of a .sql file inside this package, e.g. 'operators/next_upload_id.sql'."""
    with open(os.path.join(_ROOT, relative_path), encoding="utf-8") as f:
        return f.read()
