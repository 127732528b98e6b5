"""The insurer's account per client and month: cover given, premium billed, claims approved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.cells import cell_at, position_of, row_has_content
from rosterloom.functions.dates import add_coerced_date
from rosterloom.operators.cover import merged_cover, once_each
from rosterloom.operators.imports import import_rows
from rosterloom.operators.sheets import header_rows

#: For each kind of amount, the header of its date, that of the amount, and all headers that its sheets have.
AMOUNTS = {
    "premium": ("PERIOD", "TOTAL", ["PERIOD", "TOTAL"]),
    "claims": ("CLAIM_DATE", "AMOUNT", ["CLAIM_NO", "CLAIM_DATE", "AMOUNT", "APPROVED"]),
}


def month_number(date: Column) -> Column:
    """Months since the year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def insured_by_month(staged: DataFrame) -> DataFrame:
    """``client``, ``month`` (a number), ``insured_employees`` and ``insured_days``, for months with an insured day.

    A period only tells the months in which it begins and ends; the full months
    between come from running sums per client, so cover without a real end costs no
    more than that of a year.
    """
    employee = Window.partitionBy("client", "emp_key").orderBy("start")
    first, last = month_number(F.col("start")), month_number(F.col("end"))
    periods = merged_cover(staged).where("start IS NOT NULL").select(
        "client", "start", "end", first.alias("first"), last.alias("last"),
        # An employee whose cover pauses within a month counts once in it.
        (first == F.lag(last).over(employee)).alias("again"))
    inside = F.col("first") == F.col("last")
    days_first = F.when(inside, F.datediff("end", "start") + 1).otherwise(F.datediff(F.last_day("start"), "start") + 1)
    again = F.coalesce(F.col("again"), F.lit(False)).cast("int")

    def change(month: Column, employees: Column | int, full: Column | int, days: Column | int) -> Column:
        return F.struct(month.alias("month"), *(
            (v if isinstance(v, Column) else F.lit(v)).cast("long").alias(n) for v, n in ((employees, "employees"), (full, "full"), (days, "days"))))

    spans = (~inside).cast("int")
    changes = periods.select("client", F.inline(F.array(
        change(F.col("first"), 1 - again, 0, days_first),
        change(F.col("first") + 1, again, spans, 0),
        change(F.col("last"), 0, -spans, F.when(inside, 0).otherwise(F.dayofmonth("end"))),
        change(F.col("last") + 1, -1, 0, 0)))).groupBy("client", "month").agg(*(F.sum(c).alias(c) for c in ("employees", "full", "days")))
    client = Window.partitionBy("client").orderBy("month")
    running = changes.select(
        "client", "month", "days", F.sum("employees").over(client).alias("insured_employees"), F.sum("full").over(client).alias("full"),
        F.coalesce(F.lead("month").over(client), F.col("month") + 1).alias("next"))
    months = running.where("insured_employees > 0").select(
        "client", "insured_employees", "full", "days", F.col("month").alias("changed"), F.explode(F.sequence(F.col("month"), F.col("next") - 1)).alias("month"))
    length = F.dayofmonth(F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))))
    days = F.col("full") * length + F.when(F.col("month") == F.col("changed"), F.col("days")).otherwise(0)
    return months.select("client", "month", "insured_employees", days.alias("insured_days"))


def billed_amounts(sheet_rows: DataFrame, kind: str) -> DataFrame:
    """Every number under the amount header of ``kind`` in the imported workbooks, approved claims only.

    Columns: file_name, sheet_idx, src_row, client, date, amount, and ``left_out``:
    COLUMN if the sheet lacks one of the headers or repeats it, DATE if the row has
    no date, else null.
    """
    date_header, amount_header, headers = AMOUNTS[kind]

    def cell(header: str) -> Column:
        return cell_at(F.col("cells"), position_of(F.col("names"), header))

    rows = import_rows(sheet_rows)
    sheets = header_rows(rows).where(F.array_contains("names", amount_header)).select("file_name", "sheet_idx", "names")
    filled = rows.where((F.col("src_row") > 1) & row_has_content(F.col("cells"))).join(sheets, ["file_name", "sheet_idx"]).select(
        "file_name", "sheet_idx", "src_row", F.col("inbox").alias("client"), once_each(F.col("names"), headers).alias("complete"),
        cell(date_header).alias("date_cell"), cell(amount_header).alias("amount"), cell("APPROVED").alias("approved"))
    numbers = filled.where(F.col("amount.kind") == "number")
    if "APPROVED" in headers:
        said = F.col("approved.value")
        yes = ((F.col("approved.kind") == "bool") & (said == "TRUE")) | ((F.col("approved.kind") == "text") & (F.lower(said) == "yes"))
        # Whether a claim was approved can't be told without that column; such a claim is reported as left out.
        numbers = numbers.where(yes | (~F.col("complete") & F.col("approved").isNull()))
    dated = add_coerced_date(numbers, F.col("date_cell"), "date", with_form=False)
    return dated.select("file_name", "sheet_idx", "src_row", "client", "date", F.expr("try_cast(amount.value AS double)").alias("amount"),
                        F.when(~F.col("complete"), "COLUMN").when(F.col("date").isNull(), "DATE").alias("left_out"))


def client_month_account(sheet_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per client and month with an insured day or an amount.

    Columns: client, month (YYYY-MM), insured_employees, insured_days, premium,
    claims, loss_ratio (claims by premium, null without premium).
    """
    parts = insured_by_month(staged).withColumns({kind: F.lit(0.0) for kind in AMOUNTS})
    for kind in AMOUNTS:
        sums = billed_amounts(sheet_rows, kind).where("left_out IS NULL AND amount IS NOT NULL") \
            .groupBy("client", month_number(F.col("date")).alias("month")).agg(F.sum("amount").alias(kind))
        parts = parts.unionByName(sums, allowMissingColumns=True)
    month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    account = parts.groupBy("client", month.alias("month")).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("insured_employees", "insured_days")),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in AMOUNTS))
    return account.withColumn("loss_ratio", F.when(F.col("premium") != 0, F.col("claims") / F.col("premium")))


def amounts_left_out(sheet_rows: DataFrame) -> DataFrame:
    """Amounts that no account holds, by sheet and reason: file_name, sheet_idx, kind, left_out, rows, amount."""
    found = [billed_amounts(sheet_rows, kind).where("left_out IS NOT NULL").withColumn("kind", F.lit(kind)) for kind in AMOUNTS]
    return found[0].unionByName(found[1]).groupBy("file_name", "sheet_idx", "kind", "left_out").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount"))
