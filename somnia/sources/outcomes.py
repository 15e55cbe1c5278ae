"""Subject outcomes: the wide cardiovascular outcome table, reduced to id and label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_outcomes(outcomes: DataFrame) -> DataFrame:
    """``subject_id`` (``nsrrid``) and ``label`` (``any_cvd``, null kept); repeats kept.

    Only the two columns are selected, so a columnar scan reads nothing else.
    """
    return outcomes.select(F.col("nsrrid").cast("bigint").alias("subject_id"),
                           F.col("any_cvd").cast("int").alias("label"))


def read_outcomes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the id and label columns of a wide outcome CSV with a header row."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    return raw.select(F.col("nsrrid").try_cast("bigint").alias("nsrrid"), F.col("any_cvd").try_cast("int").alias("any_cvd"))


def outcome_conflicts(outcomes: DataFrame) -> DataFrame:
    """Subjects whose outcome rows disagree on ``any_cvd`` (null is its own value)."""
    label = F.col("any_cvd")
    return (outcomes.groupBy("nsrrid")
            .agg(F.count("*").alias("n_rows"),
                 F.count_if(label == 0).alias("n_negative"),
                 F.count_if(label == 1).alias("n_positive"),
                 F.count_if(label.isNull()).alias("n_unknown"),
                 F.count_distinct(F.coalesce(label.cast("string"), F.lit("null"))).alias("_kinds"))
            .filter(F.col("_kinds") > 1)
            .select("nsrrid", "n_rows", "n_negative", "n_positive", "n_unknown"))


COMPONENTS = ("any_chd", "mi", "stroke", "chf", "cvd_death")
"""What ``any_cvd`` sums up."""


def validate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Every outcome row with ``valid`` and, if not, the first contradiction as ``reason``; repeats kept."""
    disease, parts = F.col("any_cvd"), [F.col(c) for c in COMPONENTS]

    def holds(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    ever, unknown = F.greatest(*[holds(c == 1) for c in parts]), F.greatest(*[c.isNull() for c in parts])
    checks = {
        "disease unknown": ~holds(disease.isin(0, 1)),
        "value other than 0 and 1": F.greatest(*[holds(~c.isin(0, 1)) for c in (*parts, F.col("vital"))]),
        "no disease, but one of its kinds": holds(disease == 0) & ever,
        "disease, but none of its kinds": holds(disease == 1) & ~ever & ~unknown,
        "infarction without coronary disease": holds((F.col("mi") == 1) & (F.col("any_chd") == 0)),
        "died of the disease, but alive": holds((F.col("cvd_death") == 1) & (F.col("vital") == 1)),
        "rows of the subject disagree": F.col("_conflict").isNotNull(),
    }
    reason = F.coalesce(*[F.when(failed, F.lit(text)) for text, failed in checks.items()])
    conflicts = outcome_conflicts(outcomes).select("nsrrid", F.lit(True).alias("_conflict"))
    return outcomes.join(conflicts, "nsrrid", "left").select("nsrrid", "any_cvd", reason.isNull().alias("valid"), reason.alias("reason"))
