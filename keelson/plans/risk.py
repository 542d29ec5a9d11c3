"""Absence risk: which staff are likely to reach the monthly absence limit next month.

Features are monthly attendance and leave figures per staff member, built
with group-bys and small per-staff windows over months; the label is whether
the following month's absences reach the limit.  A logistic regression is
trained on every month but the last labelled one and checked on that held-out
month; everyone is then scored from their latest month.  Training and scoring
run in Spark ML, so the data never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import month_of, utc_date
from keelson.operators.reports import ABSENT, PRESENT
from keelson.plans._io import Tables

FEATURES = ["absences", "present", "leave_rows", "other_rows", "late_rows", "leave_days", "absences_prev3", "absence_trend"]


@dataclass
class RiskModel:
    scores: DataFrame
    held_out_auc: float | None
    held_out_month: object


def monthly_features(attendance: DataFrame, staff: DataFrame, leave: DataFrame) -> DataFrame:
    """One row per staff row and month of the attendance calendar with its monthly figures.

    The calendar runs from the first to the last month with attendance; each
    staff row expands to it, so months without rows have zero counts.
    """
    a = attendance.where(F.col("staff_id").isNotNull() & F.col("work_date").isNotNull())
    per_month = a.groupBy("staff_id", month_of("work_date").alias("month")).agg(
        F.count_if(F.col("status") == F.lit(ABSENT)).alias("absences"),
        F.count_if(F.col("status") == F.lit(PRESENT)).alias("present"),
        F.count_if(F.col("status") == F.lit("LEAVE")).alias("leave_rows"),
        F.count_if(~F.coalesce(F.col("status").isin(ABSENT, PRESENT, "LEAVE"), F.lit(False))).alias("other_rows"),
        F.count_if(F.datediff(utc_date("recorded_at"), F.col("work_date")) >= 2).alias("late_rows"),
    )
    first = a.agg(F.min(month_of("work_date"))).scalar()
    last = a.agg(F.max(month_of("work_date"))).scalar()
    grid = staff.select("staff_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    lv = leave.where(
        (F.col("status") == F.lit("Approved")) & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    ).select("staff_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    leave_days = lv.groupBy("staff_id", month_of("day").alias("month")).agg(F.count(F.lit(1)).alias("leave_days"))
    df = grid.join(per_month, ["staff_id", "month"], "left").join(leave_days, ["staff_id", "month"], "left").fillna(
        0, subset=["absences", "present", "leave_rows", "other_rows", "late_rows", "leave_days"]
    )
    w = Window.partitionBy("staff_id").orderBy("month")
    prev3 = F.sum("absences").over(w.rowsBetween(-3, -1))
    return (
        df.withColumn("absences_prev3", F.coalesce(prev3, F.lit(0)))
        .withColumn("absence_trend", F.col("absences") - F.coalesce(F.lag("absences").over(w), F.lit(0)))
        .withColumn("next_absences", F.lead("absences").over(w))
    )


def fit_absence_risk(attendance: DataFrame, staff: DataFrame, leave: DataFrame, monthly_limit: int = 4,
                     threshold: float = 0.5, max_iter: int = 20, check: bool = True) -> RiskModel:
    """Train on past months and score every staff row.

    With ``check``, a second model without the last labelled month is tried on
    that month, for ``held_out_auc``.
    """
    feats = monthly_features(attendance, staff, leave).withColumn(
        "label", (F.col("next_absences") >= F.lit(monthly_limit)).cast("double")
    )
    feats = feats.cache()
    last = feats.agg(F.max("month")).first()[0]
    labelled = feats.where(F.col("next_absences").isNotNull())
    held_month = labelled.agg(F.max("month")).first()[0]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=0.01, elasticNetParam=0.0)
    split = labelled.groupBy((F.col("month") < F.lit(held_month)).alias("train")).agg(
        F.min("label").alias("lo"), F.max("label").alias("hi")
    )
    seen = {r["train"]: {r["lo"], r["hi"]} for r in split.collect()}
    auc = None
    if check and len(seen.get(True, set())) > 1:
        trial = lr.fit(assembler.transform(labelled.where(F.col("month") < F.lit(held_month))))
        if len(seen.get(False, set())) > 1:
            test = assembler.transform(labelled.where(F.col("month") == F.lit(held_month)))
            auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(trial.transform(test))
    full = assembler.transform(labelled)
    latest = feats.where(F.col("month") == F.lit(last))
    if len(seen.get(True, set()) | seen.get(False, set())) > 1:
        model = lr.fit(full)
        scored = model.transform(assembler.transform(latest)).withColumn("risk", vector_to_array("probability")[1])
    else:
        rate = full.agg(F.avg("label")).first()[0] or 0.0
        scored = latest.withColumn("risk", F.lit(float(rate)))
    out = scored.select(
        "staff_id",
        F.add_months(F.col("month"), 1).alias("month"),
        F.col("risk").cast("double").alias("risk"),
        (F.col("risk") >= F.lit(threshold)).alias("likely"),
        F.col("absences").alias("absences_this_month"),
    )
    feats.unpersist()
    return RiskModel(out, auc, held_month)


def absence_risk_model(spark: SparkSession, base: str, monthly_limit: int = 4) -> DataFrame:
    """Risk, per staff member, of reaching ``monthly_limit`` absences in the month after the data ends."""
    t = Tables(spark, base)
    return fit_absence_risk(t.attendance, t.staff, t.leave_records, monthly_limit, check=False).scores
