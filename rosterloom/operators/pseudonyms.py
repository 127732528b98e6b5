"""Staging history without personal data, in which people can still be followed."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.cells import strip_ws
from rosterloom.functions.keys import client_of, cnic_key, emp_key

DATES = ["dob", "join_date", "ins_start_date", "ins_end_date"]
#: Text columns that become pseudonyms, with the form in which their values are compared.
COMPARED = {"emp_code": emp_key, "cnic": cnic_key} | dict.fromkeys(
    ["emp_name", "passport_no", "mobile_no", "email"], lambda text: F.upper(strip_ws(text)))


def keyed_digest(secret: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a text, in hex. Without the secret nobody can compute it for a guessed text."""
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    key = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def pseudonym(secret: bytes, column: str) -> Column:
    """A pseudonym for a column's value; equal ones for values whose compared forms are equal, null for a null or empty form."""
    form = COMPARED[column](F.col(column))
    return F.when(form != "", F.substring(keyed_digest(secret, F.concat(F.lit(column + "\0"), form)), 1, 32))


def pseudonymize_staging(staged: DataFrame, secret: bytes) -> DataFrame:
    """The staged rows with pseudonyms for texts and dates moved back by 1 to 365 days, the same number in all rows of an employee.

    Upload, client, gender, file and row number stay. The secret becomes part of
    the query plan, so keep the logs of this job as safe as the secret itself.
    """
    client, code = client_of(F.col("src_file")), emp_key(F.col("emp_code"))
    # A mark keeps a missing value apart from every text.
    employee = F.concat_ws("\0", F.lit("days"), *(F.coalesce(F.concat(F.lit("="), x), F.lit("")) for x in (client, code)))
    days = F.conv(F.substring(keyed_digest(secret, employee), 1, 15), 16, 10).cast("long") % 365 + 1
    moved = staged.withColumn("_days", days.cast("int"))
    return moved.select(*(
        pseudonym(secret, c).alias(c) if c in COMPARED else F.date_sub(c, F.col("_days")).alias(c) if c in DATES else F.col(c) for c in staged.columns))


def pseudonymize_errors(errors: DataFrame, secret: bytes) -> DataFrame:
    """The error log with the pseudonyms that its employee codes have in the staging table."""
    return errors.withColumn("emp_code", pseudonym(secret, "emp_code"))
