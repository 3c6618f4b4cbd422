"""Next-month borrowing forecast from three months of history.

Labels are each labelled user's November borrowing on a log scale,
``ln(1 + amount)``. Features are per-user aggregates of everything before:
profile fields (age, sex, credit limit, account age), purchase and loan
counts and totals per month, discount use, instalment plan lengths and
click volume. They come from one ledger aggregate (a single shuffle over
all activity) joined with the typed profiles, one row per user on both
sides. An elastic-net linear regression on standardised features (Spark
ML, trained on the executors) learns the labels; predictions are clipped at
0, the smallest label. On the shop's data it held up better than tree
ensembles, which overfit the few thousand labelled users of a small sample.

Dirty fields never fail the job: unreadable values are null in the typed
columns and become 0 plus a "missing" indicator, and users with no activity
still get a feature row and a prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.ledger import (
    LOAN,
    PURCHASE,
    click_ledger,
    ledger,
    loan_ledger,
    profile_ledger,
    purchase_ledger,
    summary_columns,
)

HISTORY_MONTHS = (8, 9, 10)
FORECAST_START = dt.date(2023, 11, 1)
HOLDOUT_FRACTION = 0.2


def _monthly(source: str, value: str | None, month: int, name: str):
    in_month = (F.col("source") == F.lit(source)) & (F.month("event_time") == F.lit(month))
    if value is None:
        return F.count(F.when(in_month, F.lit(1))).alias(name)
    return F.coalesce(F.sum(F.when(in_month, F.col(value))), F.lit(0)).cast("double").alias(name)


def user_features(
    profiles: DataFrame, purchases: DataFrame, loans: DataFrame, click_lines: DataFrame
) -> DataFrame:
    """One row per registered user: numeric features, no nulls.

    Profile fields, purchase, loan and click history all come out of one
    ledger aggregate, so the whole feature table costs a single shuffle.
    """
    rows = ledger(
        profile_ledger(profiles),
        purchase_ledger(purchases),
        loan_ledger(loans),
        click_ledger(click_lines),
    )
    monthly = []
    for m in HISTORY_MONTHS:
        monthly += [
            _monthly(LOAN, "amount", m, f"loan_total_m{m}"),
            _monthly(LOAN, None, m, f"loans_m{m}"),
            _monthly(PURCHASE, "price", m, f"spend_total_m{m}"),
            _monthly(PURCHASE, None, m, f"purchases_m{m}"),
        ]
    history = (
        rows.groupBy("uid")
        .agg(
            *summary_columns(
                "registered", "purchases", "spend_total", "discounted", "loans", "loan_total",
                "clicks", "last_loan", "mean_plannum", "age", "sex", "credit_limit", "active_date",
            ),
            *monthly,
        )
        .where(F.col("registered"))
    )
    start = F.lit(FORECAST_START)
    numeric = {
        "age": F.col("age").cast("double"),
        "credit_limit": F.col("credit_limit").cast("double"),
        "account_days": F.datediff(start, F.col("active_date")).cast("double"),
        "days_since_loan": F.datediff(start, F.to_date("last_loan")).cast("double"),
        "mean_plannum": F.col("mean_plannum").cast("double"),
    }
    counts = ["purchases", "discounted", "loans", "clicks"] + [
        f"{k}_m{m}" for m in HISTORY_MONTHS for k in ("loans", "purchases")
    ]
    money_cols = ["spend_total", "loan_total"] + [
        f"{k}_m{m}" for m in HISTORY_MONTHS for k in ("loan_total", "spend_total")
    ]
    cols = [F.col("uid")]
    for name, c in numeric.items():
        cols += [
            F.coalesce(c, F.lit(0.0)).alias(name),
            c.isNull().cast("double").alias(f"{name}_missing"),
        ]
    sex = F.col("sex")
    cols.append(F.when(sex == F.lit("1"), 1.0).when(sex == F.lit("2"), 2.0).otherwise(0.0).alias("sex"))
    # Counts are heavy-tailed (a scripted account has thousands of clicks), so they enter on a log scale.
    cols += [F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(f"log_{c}") for c in counts]
    cols += [
        F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}")
        for c in money_cols
    ]
    return history.select(*cols)


def feature_names(features: DataFrame) -> list[str]:
    """The model inputs: every column except the key and the label."""
    return [c for c in features.columns if c not in ("uid", "label")]


def fit(labelled: DataFrame, reg_param: float = 0.1, elastic_net: float = 0.5) -> PipelineModel:
    """Train the model on rows with features and a ``label`` column."""
    assembler = VectorAssembler(inputCols=feature_names(labelled), outputCol="features")
    # The regression standardises features itself, so the penalty treats them alike.
    regression = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=elastic_net,
        standardization=True,
    )
    return Pipeline(stages=[assembler, regression]).fit(labelled)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted scaled borrowing per uid, at least 0."""
    scored = model.transform(features)
    value = F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select("uid", value.alias("predicted_loan_sum"))


def labelled_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of labelled users with their label as ``label`` (double)."""
    return features.join(
        labels.select("uid", F.col("loan_sum").cast("double").alias("label")), "uid", "inner"
    )


def next_month_loan_forecast(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Predicted ``ln(1 + November borrowing)`` for every registered user without a label.

    ``features`` is :func:`user_features`; ``labels`` has ``uid`` and ``loan_sum``.
    """
    labelled = labelled_features(features, labels)
    model = fit(labelled)
    unlabelled = features.join(labels.select("uid"), "uid", "left_anti")
    return predict(model, unlabelled)


def holdout_rmse(features: DataFrame, labels: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = 11):
    """(model RMSE, mean-label RMSE) on a random ``fraction`` of labelled users held out."""
    data = labelled_features(features, labels)
    train, test = data.randomSplit([1 - fraction, fraction], seed=seed)
    model = fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = predict(model, test).join(test.select("uid", "label"), "uid")
    err = scored.agg(
        F.sqrt(F.avg((F.col("predicted_loan_sum") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("mean"),
    ).first()
    return err["model"], err["mean"]
