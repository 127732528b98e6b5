"""Learning which staged rows the processing step rejects.

The processing step's own rules are not available; its error log is. Each
staged row is described by features computed only from staging (the row and
its upload's other rows), labelled by whether the error log holds a row for
it, and a gradient-boosted tree model (Spark ML) is trained on one set of
uploads and scores another. Features are built with DataFrame expressions
and upload-level aggregates; training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.cells import strip_ws
from rosterloom.functions.keys import client_of, digits_only, emp_key

TEXT_COLUMNS = ["client_code", "emp_code", "emp_name", "cnic", "passport_no", "gender", "mobile_no", "email"]
DATE_COLUMNS = ["dob", "join_date", "ins_start_date", "ins_end_date"]


def _flag(c) -> "F.Column":
    return F.coalesce(c.cast("double"), F.lit(0.0))


def row_features(staged: DataFrame) -> DataFrame:
    """One row per distinct (upload_id, src_row) with numeric features."""
    rows = staged.dropDuplicates(["upload_id", "src_row"])
    per_upload = rows.groupBy("upload_id").agg(
        F.min_by("client_code", "src_row").alias("_client"),
        F.count(F.lit(1)).alias("_size"),
    )
    cnic_counts = rows.groupBy("upload_id", "cnic").agg(F.count(F.lit(1)).alias("_cnic_n"))
    code_counts = rows.withColumn("_ek", emp_key(F.col("emp_code"))).groupBy("upload_id", "_ek") \
        .agg(F.count(F.lit(1)).alias("_code_n"))
    j = (
        rows.withColumn("_ek", emp_key(F.col("emp_code")))
        .join(per_upload, "upload_id")
        .join(cnic_counts, ["upload_id", "cnic"], "left")
        .join(code_counts, ["upload_id", "_ek"], "left")
    )
    d = digits_only(F.col("cnic"))
    feats = {
        **{f"null_{c}": F.col(c).isNull() for c in TEXT_COLUMNS + DATE_COLUMNS},
        "cnic_digits": F.length(d),
        "cnic_13": F.length(d) == 13,
        "cnic_same_digit": d.rlike(r"^(\d)\1*$"),
        "cnic_dashed": F.col("cnic").contains("-"),
        "cnic_padded": F.col("cnic") != strip_ws(F.col("cnic")),
        "cnic_dups": F.col("_cnic_n"),
        "code_dups": F.col("_code_n"),
        "client_differs": ~F.col("client_code").eqNullSafe(F.col("_client")),
        "client_differs_trimmed": ~strip_ws(F.col("client_code")).eqNullSafe(strip_ws(F.col("_client"))),
        "client_padded": F.col("client_code") != strip_ws(F.col("client_code")),
        "client_vs_folder": ~F.col("client_code").eqNullSafe(client_of(F.col("src_file"))),
        "client_vs_folder_ci": ~F.upper(strip_ws(F.col("client_code"))).eqNullSafe(client_of(F.col("src_file"))),
        "client_lower": F.col("client_code") != F.upper(F.col("client_code")),
        "code_numeric": F.col("emp_code").rlike(r"^\s*\d+\s*$"),
        "code_padded": F.col("emp_code") != strip_ws(F.col("emp_code")),
        "code_lower": F.col("emp_code") != F.upper(F.col("emp_code")),
        "name_len": F.length("emp_name"),
        "name_upper": F.col("emp_name") == F.upper(F.col("emp_name")),
        "name_padded": F.col("emp_name") != strip_ws(F.col("emp_name")),
        "name_ascii": F.col("emp_name").rlike(r"^[\x00-\x7F]*$"),
        "cover_days": F.datediff("ins_end_date", "ins_start_date"),
        "cover_reversed": F.col("ins_end_date") < F.col("ins_start_date"),
        "cover_not_year": F.datediff("ins_end_date", "ins_start_date") != 365,
        "age_at_join": F.datediff("join_date", "dob") / 365.25,
        "age_at_start": F.datediff("ins_start_date", "dob") / 365.25,
        "join_after_start": F.col("join_date") > F.col("ins_start_date"),
        "join_to_start": F.datediff("ins_start_date", "join_date"),
        "start_year": F.year("ins_start_date"),
        "dob_year": F.year("dob"),
        "join_year": F.year("join_date"),
        "mobile_digits": F.length(digits_only(F.col("mobile_no"))),
        "mobile_dashed": F.col("mobile_no").contains("-"),
        "email_at": F.col("email").contains("@"),
        "email_upper": F.col("email") != F.lower(F.col("email")),
        "passport_len": F.length("passport_no"),
        "gender_len": F.length("gender"),
        "upload_size": F.col("_size"),
    }
    return j.select("upload_id", "src_row", *[_flag(v).alias(k) for k, v in feats.items()])


def labelled_rows(staged: DataFrame, audit: DataFrame, errors: DataFrame) -> DataFrame:
    """Features of rows of uploads with a DONE audit row, labelled 1 when
    the error log holds a row for them."""
    done = audit.where(F.col("status") == "DONE").select("upload_id").distinct()
    feats = row_features(staged.join(done, "upload_id", "left_semi"))
    failed = errors.select("upload_id", "src_row").distinct().withColumn("label", F.lit(1.0))
    return feats.join(failed, ["upload_id", "src_row"], "left").fillna({"label": 0.0})


# Row-level signals that carry most of the rejections seen in the error log.
CORE_FEATURES = ["null_cnic", "cnic_same_digit", "cnic_13", "cover_reversed", "client_vs_folder", "client_differs",
                 "null_emp_name", "null_client_code"]


def fit_and_score(labelled: DataFrame, seed: int = 11, model: str = "logistic") -> DataFrame:
    """Train on even upload ids, score odd ones: upload_id, src_row, p_reject, label.

    ``logistic`` fits a regularised logistic regression on the core signals
    (robust with few uploads); ``gbt`` fits gradient-boosted trees on all
    features.
    """
    train = labelled.where(F.col("upload_id") % 2 == 0)
    test = labelled.where(F.col("upload_id") % 2 == 1)
    if model == "gbt":
        feature_cols = [c for c in labelled.columns if c not in ("upload_id", "src_row", "label")]
        learner = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=5, seed=seed)
    else:
        feature_cols = CORE_FEATURES
        learner = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.001, maxIter=100)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=feature_cols, outputCol="features"), learner])
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select(
        "upload_id", "src_row", vector_to_array("probability")[1].alias("p_reject"), "label")
