"""Identity checks across employees, clients and uploads.

Pairwise reports never join all members of a group with each other: cover
overlaps use a bucketed range join on cover months, near-duplicate names a
pigeonhole (segment) join that is exact for edit distance 2, and person
groups an iterative connected-components job that aggregates per identifier
map-side, so a filler value shared by many rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.keys import client_of, cnic_key, digits_only, email_key, name_form, passport_key
from rosterloom.operators.history import keyed, latest_records
from rosterloom.session import checkpoint_dir, materialize


def cnic_shared_by_employees(staged: DataFrame) -> DataFrame:
    """Identity numbers one client staged under two or more employee codes.

    Columns: client, cnic_key, employees, emp_keys (ascending).
    """
    pairs = keyed(staged).where(F.col("cnic_key").isNotNull()).select("client", "cnic_key", "emp_key").distinct()
    return (
        pairs.groupBy("client", "cnic_key")
        .agg(F.count(F.lit(1)).alias("employees"), F.array_sort(F.collect_list("emp_key")).alias("emp_keys"))
        .where(F.col("employees") >= 2)
    )


def identity_conflicts(staged: DataFrame) -> DataFrame:
    """Employees staged with two or more distinct identity numbers.

    Columns: client, emp_key, cnic_count, cnic_keys (ascending).
    """
    pairs = keyed(staged).where(F.col("cnic_key").isNotNull()).select("client", "emp_key", "cnic_key").distinct()
    return (
        pairs.groupBy("client", "emp_key")
        .agg(F.count(F.lit(1)).alias("cnic_count"), F.array_sort(F.collect_list("cnic_key")).alias("cnic_keys"))
        .where(F.col("cnic_count") >= 2)
    )


def placeholder_identifiers(staged: DataFrame, min_employees: int = 10) -> DataFrame:
    """Identity digit strings carried by many different employees.

    Columns: digits, employees, clients.
    """
    k = keyed(staged).select("client", "emp_key", digits_only(F.col("cnic")).alias("digits")) \
        .where(F.col("digits").isNotNull() & (F.col("digits") != ""))
    emps = k.distinct()
    return (
        emps.groupBy("digits")
        .agg(F.count(F.lit(1)).alias("employees"), F.countDistinct("client").alias("clients"))
        .where(F.col("employees") >= min_employees)
    )


def _before(ca: Column, ea: Column, cb: Column, eb: Column) -> Column:
    return (ca < cb) | ((ca == cb) & (ea < eb))


def cover_overlap_conflicts(staged: DataFrame) -> DataFrame:
    """Different employees whose latest records share an identity number and
    whose cover periods overlap by at least one day.

    Range join: each period is listed under every calendar month it touches,
    the join is on (cnic_key, month), and a pair is kept only in the month
    where the later of the two starts falls, so each pair appears once.
    Columns: cnic_key, client_a, emp_a, client_b, emp_b, overlap_days.
    """
    lr = latest_records(staged).where(
        F.col("cnic_key").isNotNull() & F.col("ins_start_date").isNotNull() & F.col("ins_end_date").isNotNull()
        & (F.col("ins_start_date") <= F.col("ins_end_date"))
    ).select("client", "emp_key", "cnic_key", "ins_start_date", "ins_end_date")
    months = lr.withColumn(
        "bucket",
        F.explode(F.sequence(F.trunc("ins_start_date", "month"), F.trunc("ins_end_date", "month"),
                             F.expr("interval 1 month"))),
    )
    a = months.select(*[F.col(c).alias(f"a_{c}") for c in months.columns])
    b = months.select(*[F.col(c).alias(f"b_{c}") for c in months.columns])
    j = a.join(b, (F.col("a_cnic_key") == F.col("b_cnic_key")) & (F.col("a_bucket") == F.col("b_bucket")))
    later_start = F.greatest("a_ins_start_date", "b_ins_start_date")
    earlier_end = F.least("a_ins_end_date", "b_ins_end_date")
    kept = j.where(
        _before(F.col("a_client"), F.col("a_emp_key"), F.col("b_client"), F.col("b_emp_key"))
        & (later_start <= earlier_end)
        & (F.trunc(later_start, "month") == F.col("a_bucket"))
    )
    return kept.select(
        F.col("a_cnic_key").alias("cnic_key"), F.col("a_client").alias("client_a"), F.col("a_emp_key").alias("emp_a"),
        F.col("b_client").alias("client_b"), F.col("b_emp_key").alias("emp_b"),
        (F.datediff(earlier_end, later_start) + 1).cast("int").alias("overlap_days"),
    )


def employee_transfers(staged: DataFrame) -> DataFrame:
    """People seen by identity number in one client's uploads and later in
    another's. Columns: cnic_key, from_client, to_client, last_from_upload,
    first_to_upload."""
    k = staged.select(
        client_of(F.col("src_file")).alias("client"), "upload_id", cnic_key(F.col("cnic")).alias("cnic_key"),
    )
    spans = k.where(F.col("cnic_key").isNotNull()).groupBy("cnic_key", "client").agg(
        F.min("upload_id").alias("first_id"), F.max("upload_id").alias("last_id")
    )
    a = spans.select(F.col("cnic_key"), F.col("client").alias("from_client"), F.col("last_id").alias("last_from_upload"))
    b = spans.select(F.col("cnic_key").alias("_k"), F.col("client").alias("to_client"),
                     F.col("first_id").alias("first_to_upload"))
    return a.join(b, (F.col("cnic_key") == F.col("_k")) & (F.col("last_from_upload") < F.col("first_to_upload"))
                  & (F.col("from_client") != F.col("to_client"))).select(
        "cnic_key", "from_client", "to_client", "last_from_upload", "first_to_upload")


# Pigeonhole join for edit distance <= MAX_EDITS: a string of length L is cut
# into MAX_EDITS + 1 segments; any string within MAX_EDITS edits contains one
# of them at a position shifted by at most MAX_EDITS.
MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1


def _segment_bounds(length: Column, i: int) -> tuple[Column, Column]:
    """0-based start and length of segment i of a string of ``length``."""
    base = F.floor(length / _SEGMENTS).cast("int")
    longer = (length - base * _SEGMENTS).cast("int")  # the last ``longer`` segments get one extra
    short_count = _SEGMENTS - longer
    seg_len = F.when(F.lit(i) < short_count, base).otherwise(base + 1)
    start = F.when(F.lit(i) < short_count, base * i).otherwise(base * short_count + (base + 1) * (F.lit(i) - short_count))
    return start.cast("int"), seg_len.cast("int")


def fuzzy_duplicate_employees(staged: DataFrame) -> DataFrame:
    """Pairs of different employees of one client whose latest records have
    the same birth date and names within two single-character edits.

    Columns: client, emp_a, emp_b, name_a, name_b, distance.
    """
    lr = latest_records(staged).where(F.col("dob").isNotNull()).select(
        "client", "emp_key", "dob", name_form(F.col("emp_name")).alias("nf")
    ).where(F.col("nf").isNotNull()).withColumn("L", F.length("nf"))

    # Index: every name with at least _SEGMENTS characters, cut into segments.
    idx_rows = []
    for i in range(_SEGMENTS):
        st, ln = _segment_bounds(F.col("L"), i)
        idx_rows.append(F.struct(F.lit(i).alias("seg"), F.substring("nf", st + 1, ln).alias("piece")))
    index = lr.where(F.col("L") >= _SEGMENTS).select(
        "client", "dob", F.col("emp_key").alias("i_emp"), F.col("nf").alias("i_nf"), F.col("L").alias("i_len"),
        F.explode(F.array(*idx_rows)).alias("s"),
    ).select("client", "dob", "i_emp", "i_nf", "i_len", F.col("s.seg").alias("seg"), F.col("s.piece").alias("piece"))

    # Probes: for every target length within MAX_EDITS, every segment and
    # every shift, the substring of the probing name at that place.
    probes = lr.select(
        "client", "dob", F.col("emp_key").alias("p_emp"), F.col("nf").alias("p_nf"), F.col("L").alias("p_len"),
        F.explode(F.sequence(F.greatest(F.col("L") - MAX_EDITS, F.lit(_SEGMENTS)), F.col("L") + MAX_EDITS)).alias("t_len"),
    ).where(F.col("t_len") >= _SEGMENTS)
    probes = probes.select("*", F.explode(F.sequence(F.lit(0), F.lit(_SEGMENTS - 1))).alias("seg"))
    probes = probes.select("*", F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))).alias("shift"))
    starts = F.lit(0)
    lens = F.lit(0)
    for i in range(_SEGMENTS):
        st_i, ln_i = _segment_bounds(F.col("t_len"), i)
        starts = F.when(F.col("seg") == i, st_i).otherwise(starts)
        lens = F.when(F.col("seg") == i, ln_i).otherwise(lens)
    probes = probes.withColumn("_st", starts + F.col("shift")).withColumn("_ln", lens).where(
        (F.col("_st") >= 0) & (F.col("_st") + F.col("_ln") <= F.col("p_len"))
    ).select("client", "dob", "p_emp", "p_nf", "t_len", "seg", F.substring("p_nf", F.col("_st") + 1, F.col("_ln")).alias("piece"))

    cand = probes.join(
        index, (probes["client"] == index["client"]) & (probes["dob"] == index["dob"])
        & (probes["t_len"] == index["i_len"]) & (probes["seg"] == index["seg"]) & (probes["piece"] == index["piece"])
    ).select(probes["client"], "p_emp", "p_nf", "i_emp", "i_nf").where(F.col("p_emp") != F.col("i_emp"))
    long_pairs = cand.select(
        "client",
        F.least("p_emp", "i_emp").alias("emp_a"), F.greatest("p_emp", "i_emp").alias("emp_b"),
        F.when(F.col("p_emp") < F.col("i_emp"), F.col("p_nf")).otherwise(F.col("i_nf")).alias("name_a"),
        F.when(F.col("p_emp") < F.col("i_emp"), F.col("i_nf")).otherwise(F.col("p_nf")).alias("name_b"),
    ).distinct()

    # Names shorter than _SEGMENTS characters are within MAX_EDITS of each
    # other whenever both are that short; pair them directly.
    short = lr.where(F.col("L") < _SEGMENTS)
    sa = short.select("client", "dob", F.col("emp_key").alias("emp_a"), F.col("nf").alias("name_a"))
    sb = short.select(F.col("client").alias("_c"), F.col("dob").alias("_d"), F.col("emp_key").alias("emp_b"),
                      F.col("nf").alias("name_b"))
    short_pairs = sa.join(sb, (F.col("client") == F.col("_c")) & (F.col("dob") == F.col("_d"))
                          & (F.col("emp_a") < F.col("emp_b"))).select("client", "emp_a", "emp_b", "name_a", "name_b")

    pairs = long_pairs.unionByName(short_pairs)
    dist = F.levenshtein("name_a", "name_b", MAX_EDITS)
    return pairs.select("client", "emp_a", "emp_b", "name_a", "name_b", dist.alias("distance")) \
        .where((F.col("distance") >= 0) & (F.col("distance") <= MAX_EDITS)) \
        .select("client", "emp_a", "emp_b", "name_a", "name_b", F.col("distance").cast("int").alias("distance"))


def person_links(staged: DataFrame) -> DataFrame:
    """Edges between employees (as 'client|emp_key') and the identifiers
    their staged rows carry. Columns: node, ident."""
    k = keyed(staged).select(
        F.concat_ws("|", "client", "emp_key").alias("node"),
        "cnic_key", passport_key(F.col("passport_no")).alias("pp"), email_key(F.col("email")).alias("em"),
    )
    idents = F.array(
        F.when(F.col("cnic_key").isNotNull(), F.concat(F.lit("c:"), "cnic_key")),
        F.when(F.col("pp").isNotNull(), F.concat(F.lit("p:"), "pp")),
        F.when(F.col("em").isNotNull(), F.concat(F.lit("e:"), "em")),
    )
    return k.select("node", F.explode(F.filter(idents, lambda x: x.isNotNull())).alias("ident")).distinct()


def person_clusters(staged: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Employees grouped into persons by shared identity number, passport or
    email, transitively (connected components by min-label propagation over
    the employee-identifier graph; lineage is cut every round).

    Columns: client, emp_key, person_id, group_size.
    """
    spark = staged.sparkSession
    checkpoint_dir(spark)
    nodes = keyed(staged).select(F.concat_ws("|", "client", "emp_key").alias("node"), "client", "emp_key").distinct()
    edges = person_links(staged).transform(materialize)
    labels = nodes.select("node", F.col("node").alias("label")).transform(materialize)
    for _ in range(max_rounds):
        ident_label = edges.join(labels, "node").groupBy("ident").agg(F.min("label").alias("il"))
        proposed = edges.join(ident_label, "ident").groupBy("node").agg(F.min("il").alias("pl"))
        new_labels = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("pl", "label")).alias("label"), (F.col("pl") < F.col("label")).alias("_chg")
        ).transform(materialize)
        changed = new_labels.where(F.col("_chg")).limit(1).count()
        labels = new_labels.drop("_chg")
        # Pointer jumping: a node takes its label's own label, so long chains
        # of links settle in logarithmically many rounds.
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        labels = labels.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("_next", "label")).alias("label"))
        if changed == 0:
            break
    else:
        raise RuntimeError(f"person groups did not settle within {max_rounds} rounds")
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return nodes.join(labels, "node").join(sized, "label").select(
        "client", "emp_key", F.col("label").alias("person_id"), "group_size"
    )
