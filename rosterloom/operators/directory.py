"""One entry per insured person across clients and employee codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.cells import strip_ws
from rosterloom.functions.keys import email_key, passport_key
from rosterloom.operators.history import keyed
from rosterloom.operators.identity import person_clusters

#: Fields in which two different values for one person are a contradiction.
IDENTIFYING = ["cnic_key", "dob", "passport_no"]


def member_directory(staged: DataFrame) -> DataFrame:
    """The latest known value of every field of each person, as grouped by ``person_clusters``.

    Columns: person_id, emp_name, cnic_key, passport_no, dob, gender, mobile_no,
    email, employees, clients, conflicts. A field comes from the person's newest row
    that has it, so a gap in the newest roster doesn't erase what an older one said;
    of several values in that place the smallest is taken. ``conflicts`` names the
    identifying fields that were given with different values.
    """
    # Clusters name an employee by client and code in one text, which a missing client doesn't turn into null.
    employee = F.concat_ws("|", "client", "emp_key").alias("employee")
    persons = person_clusters(staged).select(employee, "person_id", "group_size")

    def text(name: str) -> F.Column:
        stripped = strip_ws(F.col(name))
        return F.when(stripped != "", stripped).alias(name)

    rows = keyed(staged).select(
        employee, "client", "upload_id", "src_row", text("emp_name"), "cnic_key", passport_key(F.col("passport_no")).alias("passport_no"), "dob",
        text("gender"), text("mobile_no"), email_key(F.col("email")).alias("email"))
    fields = rows.columns[4:]

    def latest(name: str) -> F.Column:
        newest_first = F.struct(-F.col("upload_id"), -F.col("src_row"), F.col(name).alias("value"))
        return F.min(F.when(F.col(name).isNotNull(), newest_first))["value"].alias(name)

    conflicts = F.array_compact(F.array(*(F.when(F.min(c) != F.max(c), F.lit(c)) for c in IDENTIFYING)))
    return rows.join(persons, "employee").groupBy("person_id").agg(
        *map(latest, fields), F.max("group_size").alias("employees"), F.sort_array(F.collect_set("client")).alias("clients"), conflicts.alias("conflicts"))
