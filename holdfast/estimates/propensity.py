"""Propensity models for churn of active customers and win-back of lapsed customers.

Point-in-time features are computed for each customer at several month ends: at the cutoff for
scoring, and at earlier months for training. Each training label's quarter ends by the cutoff, so
no later data can leak into a score and the quarter after the cutoff is a true holdout set.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import days_inclusive, last_day_of, month_number
from holdfast.models.periods import CUSTOMER_KEY
from holdfast.operators.intervals import is_period_start, build_timeline
from holdfast.operators.totals import union_all
from holdfast.params import DIMENSION_COLUMNS
from holdfast.session import materialise, create_small_df
from holdfast.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

HORIZON_MONTHS = 3
# Months before the cutoff at which training examples are taken. Each must be >= HORIZON_MONTHS.
TRAINING_LAGS = (3, 6, 9)

FEATURES = (
    "tenure",
    "last_run",
    "idle",
    "spell_length",
    "spells",
    "runs",
    "live",
    *DIMENSION_COLUMNS,
)
HASHED_FEATURES = 4096
RIDGE_PENALTY = 0.003


def churn_risk_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability (``risk``) of an inactive month for customers active at the cutoff.

    The cutoff is three complete months before the snapshot; ``churned`` is the actual outcome.
    """
    return _train_and_score(
        Warehouse.of(spark, source),
        "churn_risk",
        applies=F.col("live_spells") > 0,
        happens=F.col("active_months_ahead") < HORIZON_MONTHS,
    ).toDF("customer_id", "churned", "risk")


def winback_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the reactivation probability (``chance``) for customers inactive in the cutoff month.

    The cutoff is three complete months before the snapshot; ``returned`` is the actual outcome.
    """
    return _train_and_score(
        Warehouse.of(spark, source),
        "winback",
        applies=month_number("last_day") < F.col("month"),
        happens=F.col("active_months_ahead") > 0,
    ).toDF("customer_id", "returned", "chance")


def build_customer_histories(spells: DataFrame, months: Sequence[int]) -> DataFrame:
    """Aggregate each customer's history as of the end of each month in ``months``.

    Months before a customer's first spell are omitted. A *run* is a sequence of consecutive active
    days, and spells with the same start count as one. ``active_months_ahead`` counts the active
    months in the prediction horizon; all other columns use only data through the end of the month.
    """
    month, as_of = F.col("month"), F.col("as_of")
    start = F.when(F.col("start") <= as_of, F.col("start"))
    last_day = F.max(F.when(start.isNotNull(), F.least("end", as_of)))
    run_start = F.when(is_period_start(tolerance=1), start)
    has_ended = F.col("end") < as_of
    first_new_month = F.greatest(
        month_number("start"), month_number("previous_end") + 1
    )
    overlap_start = F.greatest("first_new_month", month + 1)
    overlap_end = F.least("last_month", month + HORIZON_MONTHS)
    month_ends = [
        F.struct(
            F.lit(month_index).alias("month"),
            F.lit(last_day_of(month_index)).alias("as_of"),
        )
        for month_index in months
    ]
    return (
        build_timeline(spells, CUSTOMER_KEY)
        .withColumns(
            {"first_new_month": first_new_month, "last_month": month_number("end")}
        )
        .select("*", F.inline(F.array(*month_ends)))
        .groupBy("customer_id", "month", "as_of")
        .agg(
            F.count(start).alias("spell_count"),
            F.count(F.when(~has_ended, start)).alias("live_spells"),
            F.avg(F.when(has_ended, days_inclusive("start", "end"))).alias(
                "mean_spell_days"
            ),
            F.count(run_start).alias("run_count"),
            days_inclusive(F.max(run_start), last_day).alias("last_run_days"),
            days_inclusive(F.min(start), as_of).alias("tenure_days"),
            last_day.alias("last_day"),
            F.datediff(as_of, last_day).alias("idle_days"),
            F.sum(F.greatest(overlap_end - overlap_start + 1, F.lit(0))).alias(
                "active_months_ahead"
            ),
        )
        .filter(F.col("spell_count") > 0)
    )


def with_features(histories: DataFrame) -> DataFrame:
    """Bin the numeric history columns so that each bin gets its own model coefficient."""

    def log_bin(column: str, bins_per_doubling: int) -> Column:
        return F.floor(bins_per_doubling * F.log2(1 + F.col(column) / 15))

    binned_features = {
        "tenure": log_bin("tenure_days", 1),
        "last_run": log_bin("last_run_days", 2),
        "idle": log_bin("idle_days", 2),
        "spell_length": log_bin("mean_spell_days", 1),
        "spells": F.floor(F.log2("spell_count")),
        "runs": F.least("run_count", F.lit(4)),
        "live": F.least("live_spells", F.lit(4)),
    }
    return histories.withColumns(binned_features)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``outcome`` on the features.

    Identical examples are first aggregated into one weighted row, so the solver iterates over
    distinct combinations of features and label rather than over customers.
    """
    example_counts = examples.groupBy(
        *FEATURES, F.col("outcome").cast("double").alias("label")
    ).count()
    # Add one featureless example per class so the fit is defined even for single-class data.
    prior = create_small_df(
        examples.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    # Sort to make the solver's floating-point sums, and therefore the scores, deterministic.
    weighted_examples = union_all([example_counts, prior]).orderBy(
        *example_counts.columns
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        numFeatures=HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(materialise(weighted_examples))


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted probability of the outcome."""
    scored = model.transform(examples).withColumn(
        "score", vector_to_array("probability")[1]
    )
    return scored.select(*examples.columns, "score")


def _train_and_score(
    warehouse: Warehouse, name: str, applies: Column, happens: Column
) -> DataFrame:
    cutoff = warehouse.params.last_complete_month - HORIZON_MONTHS
    months = [cutoff, *(cutoff - lag for lag in TRAINING_LAGS)]
    histories = warehouse.labelled(
        build_customer_histories(warehouse.spells, months).filter(applies)
    )
    examples = materialise(
        with_features(histories).select(
            "customer_id", "month", *FEATURES, happens.alias("outcome")
        )
    )
    model_path = (
        f"{warehouse.store.root}/models/{name}/{last_day_of(cutoff)}-{uuid.uuid4().hex}"
    )
    train(examples.filter(F.col("month") < cutoff)).save(model_path)
    log.info("stored the %s model at %s", name, model_path)
    scored = score(
        PipelineModel.load(model_path), examples.filter(F.col("month") == cutoff)
    )
    return scored.select("customer_id", "outcome", "score")
