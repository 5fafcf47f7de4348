"""Early warning: how likely a patient's next window is to break a threshold rule.

A logistic regression learns from pairs of windows that follow each other.  It sees how far each mean of the
first window lies from the thresholds, which of them it breaks and which vitals are missing.  The fitted model
is saved, so later windows are scored without fitting again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.operators.rules import MONITOR_RULES, rule_cascade

#: The share of pairs, earliest first, that the model learns from.
TRAINING_SHARE = 0.8
#: Distances from a threshold count up to this share of it.
REACH = 0.25


def following_pairs(windows: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Each window whose patient has one right after it, with ``abnormal_next``: whether a rule labels that one."""
    labelled = windows.withColumn("abnormal", rule_cascade(settings).isNotNull())
    after = labelled.select(
        F.col("patient_id").alias("next_patient"), F.col("age_group").alias("next_group"), F.col("window_start").alias("next_start"), F.col("abnormal").alias("abnormal_next")
    )
    same = (F.col("patient_id") == F.col("next_patient")) & F.col("age_group").eqNullSafe(F.col("next_group")) & (F.col("window_end") == F.col("next_start"))
    return labelled.join(after, same).drop("next_patient", "next_group", "next_start", "abnormal")


def training_end(pairs: DataFrame, share: float = TRAINING_SHARE) -> Column:
    """The earliest window start by which at least ``share`` of the pairs have started, as a literal; null without pairs.

    Pairs are counted by start first, so one task puts only the distinct starts in order.
    """
    starts = pairs.groupBy("window_start").agg(F.count("*").alias("pairs"))
    so_far = F.sum("pairs").over(Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0))
    placed = starts.select("window_start", so_far.alias("so_far"), F.sum("pairs").over(Window.partitionBy()).alias("total"))
    return F.lit(placed.where(F.col("so_far") >= share * F.col("total")).agg(F.min("window_start")).first()[0]).cast("timestamp")


def features(settings: MonitorSettings) -> dict[str, Column]:
    """What the model sees of a window."""
    out = {}
    for rule in MONITOR_RULES:
        limit = rule.threshold(settings)
        beyond = (F.col(rule.metric) - limit) / limit * (1 if rule.op == ">" else -1)
        out[f"beyond_{rule.threshold_setting}"] = F.greatest(F.least(F.coalesce(beyond, F.lit(-REACH)), F.lit(REACH)), F.lit(-REACH))
        out[f"breaks_{rule.threshold_setting}"] = F.coalesce(beyond > 0, F.lit(False)).cast("double")
        out[f"lacks_{rule.metric}"] = F.col(rule.metric).isNull().cast("double")
    out["abnormal_now"] = rule_cascade(settings).isNotNull().cast("double")
    return out


def fit(pairs: DataFrame, settings: MonitorSettings = MonitorSettings()) -> PipelineModel:
    """Learn from ``pairs`` how likely ``abnormal_next`` is."""
    seen = features(settings)
    rows = pairs.select(*(value.alias(name) for name, value in seen.items()), F.col("abnormal_next").cast("double").alias("label"))
    return Pipeline(stages=[VectorAssembler(inputCols=list(seen), outputCol="features"), LogisticRegression(regParam=1e-4, maxIter=50)]).fit(rows)


def scored(windows: DataFrame, model: PipelineModel, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """``windows`` with ``probability``, the model's estimate that the next window breaks a rule."""
    rows = windows.select(F.struct("*").alias("row"), *(value.alias(name) for name, value in features(settings).items()))
    return model.transform(rows).select("row.*", vector_to_array("probability")[1].alias("probability"))
