"""Cancellation risk of open orders, learned from orders that ended delivered or cancelled.

Features come from the order (quantity, amounts, weekday, discount against the product's price),
the customer (state, order count) and the product (category, price, margin). A logistic
regression is fitted with Spark ML, which trains by distributed aggregation over the partitions,
so neither the training rows nor the scored rows pass through the driver.

On Spark 4.1 the ML transformers cannot be shipped to executors from a session that has used
DataFrame observations; give these functions DataFrames of a session that has not (for example
``spark.newSession()``), as the model job does.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_status
from ..session import store

log = logging.getLogger(__name__)

OPEN_STATUSES = ("pending", "processing", "shipped")
NUMERIC = ("quantity", "unit_price_d", "total_d", "weekday", "discount", "customer_orders",
           "price_d", "margin_d")
CATEGORICAL = ("state", "category")


def order_features(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with its model inputs and normalised status."""
    # Written out before the join, so that the orders of a frequent customer can be split.
    per_customer = store(fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                         .agg(F.count(F.lit(1)).alias("customer_orders")), "customer-orders")
    cust = customers.select("customer_id", F.upper(F.trim("state")).alias("state"))
    prod = products.select("product_id", F.lower(F.trim("category")).alias("category"),
                           F.col("price").cast("double").alias("price_d"),
                           F.col("profit_margin").cast("double").alias("margin_d"))
    f = (fact.join(per_customer, "customer_id", "left")
         .join(cust, "customer_id", "left")
         .join(prod, "product_id", "left"))
    unit = F.col("unit_price").cast("double")
    return f.select(
        "order_id", "customer_id", normalize_status("status").alias("status"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce(unit, F.lit(0.0)).alias("unit_price_d"),
        F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)).alias("total_d"),
        F.coalesce(F.dayofweek("order_date").cast("double"), F.lit(0.0)).alias("weekday"),
        F.coalesce(F.col("price_d") - unit, F.lit(0.0)).alias("discount"),
        F.coalesce(F.col("customer_orders").cast("double"), F.lit(0.0)).alias("customer_orders"),
        F.coalesce("price_d", F.lit(0.0)).alias("price_d"),
        F.coalesce("margin_d", F.lit(0.0)).alias("margin_d"),
        _label_text("state").alias("state"),
        _label_text("category").alias("category"))


def _label_text(c: str):
    """Category values for one-hot encoding: NULL and empty text become ``'?'``."""
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("?"))


def labelled(features: DataFrame) -> DataFrame:
    """Orders with a final status; label 1.0 for cancelled."""
    return (features.where(F.col("status").isin("delivered", "cancelled"))
            .withColumn("label", (F.col("status") == "cancelled").cast("double")))


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label",
                                     regParam=reg_param, standardization=True, maxIter=50))
    return Pipeline(stages=stages)


@dataclass
class RiskModel:
    model: PipelineModel
    holdout_auc: float | None

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features)
        return scored.select("order_id", "customer_id", "status",
                             vector_to_array("probability")[1].alias("cancel_risk"))


def binned_auc(scored: DataFrame, bins: int = 1000) -> float | None:
    """Area under the ROC curve from a histogram of scores per outcome.

    Scores are counted in ``bins`` equal-width bins per label by one aggregation; the curve is
    then integrated over at most ``bins`` rows. Ties within a bin count half, so the error is at
    most the share of pairs falling in a common bin.
    """
    p = vector_to_array("probability")[1]
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    hist = (scored.groupBy(b.alias("b"))
            .agg(F.count_if(F.col("label") == 1.0).alias("pos"),
                 F.count_if(F.col("label") == 0.0).alias("neg"))
            .orderBy(F.col("b").desc()).collect())
    total_pos = sum(r["pos"] for r in hist)
    total_neg = sum(r["neg"] for r in hist)
    if not total_pos or not total_neg:
        return None
    area, neg_above = 0.0, 0
    for r in hist:
        area += r["pos"] * (neg_above + 0.5 * r["neg"])
        neg_above += r["neg"]
    return 1.0 - area / (total_pos * total_neg)


def train_risk_model(features: DataFrame, holdout: float = 0.2, seed: int = 11) -> RiskModel:
    """Fit on a random split of the labelled orders and report the area under the ROC curve on
    the held-out part; the returned model is refitted on all labelled orders."""
    data = labelled(features).cache()
    train, test = data.randomSplit([1 - holdout, holdout], seed)
    auc = None
    # The area under the curve needs both outcomes among the held-out orders.
    classes = test.agg(F.count_distinct("label").alias("n")).first()["n"]
    if classes == 2 and train.limit(1).count():
        fitted = risk_pipeline().fit(train)
        auc = binned_auc(fitted.transform(test))
    else:
        log.warning("held-out orders lack one of the two outcomes; no AUC reported")
    return RiskModel(risk_pipeline().fit(data), auc)


def score_open_orders(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cancellation risk of every open (pending, processing, shipped) order."""
    features = order_features(fact, customers, products).cache()
    model = train_risk_model(features)
    return model.score(features.where(F.col("status").isin(*OPEN_STATUSES)))
