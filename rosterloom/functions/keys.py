"""Identity keys derived from staged rows.

Staged text is kept exactly as senders typed it; these keys make rows of one
employee or one person comparable across uploads and clients.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterloom.functions.cells import path_segment, strip_ws


def client_of(src_file: Column) -> Column:
    """The sender's folder: second '/'-separated segment of the file path."""
    return path_segment(src_file, 1)


def month_of(src_file: Column) -> Column:
    """Sending month ``YYYY-MM``: third segment of the file path."""
    return path_segment(src_file, 2)


def emp_key(emp_code: Column) -> Column:
    """Employee code stripped and upper-cased; null when empty."""
    k = F.upper(strip_ws(emp_code))
    return F.when(k != "", k)


def digits_only(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def cnic_key(cnic: Column) -> Column:
    """13-digit identity number with formatting removed; null for anything
    else, and for fillers made of a single repeated digit."""
    d = digits_only(cnic)
    return F.when((F.length(d) == 13) & ~d.rlike(r"^(\d)\1{12}$"), d)


def passport_key(passport: Column) -> Column:
    k = F.upper(strip_ws(passport))
    return F.when(k != "", k)


def email_key(email: Column) -> Column:
    k = F.lower(strip_ws(email))
    return F.when(k != "", k)


def name_form(name: Column) -> Column:
    """Lower-cased name with outer white space removed and inner runs of
    white space made one space."""
    return F.regexp_replace(strip_ws(F.lower(name)), r"(?U)\s+", " ")
