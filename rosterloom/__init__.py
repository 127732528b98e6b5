"""rosterloom: a Spark engine for loading employee-insurance roster workbooks.

Workbooks arrive from client companies, are decoded into sheet rows, checked,
staged as numbered uploads and validated by rules that write an audit log and
an error log. Every job here is a DataFrame transformation that Spark plans,
partitions and shuffles; nothing is pulled whole onto the driver.
"""

__version__ = "0.1.0"
