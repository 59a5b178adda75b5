"""The cancellation model learns a planted signal and scores every open order."""

import datetime as dt
import random
from decimal import Decimal

from starweave.operators.risk import order_features, score_open_orders, train_risk_model
from starweave.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS


def _tables(spark):
    # Made-up orders: orders of the 'gadgets' category are the ones that get cancelled
    # (best possible held-out AUC about 0.87).
    rng = random.Random(5)
    products = [(p, f"P{p}", 1, "None", "gadgets" if p % 2 else "books", Decimal("10.00"),
                 Decimal("5.00"), Decimal("50.00"), 1, None, None, None) for p in range(1, 11)]
    customers = [(c, "A", "B", "e", "p", "a", "c", "NY", "z", None, None, None)
                 for c in range(1, 51)]
    fact = []
    for o in range(1, 3001):
        p, q = rng.randint(1, 10), rng.randint(1, 5)
        risky = p % 2 == 1
        final = rng.random() < (0.85 if risky else 0.1)
        status = rng.choice(["PENDING", "processing"]) if o % 5 == 0 else (
            "Cancelled" if final else "delivered")
        fact.append((o, rng.randint(1, 50), p, q, Decimal("10.00"), Decimal(10 * q),
                     dt.date(2024, 1, 1 + o % 28), status, None, None, None))
    return (spark.createDataFrame(fact, FACT_ORDERS), spark.createDataFrame(customers, DIM_CUSTOMERS),
            spark.createDataFrame(products, DIM_PRODUCTS))


# The model needs a session that has not used DataFrame observations (see the model job).
def test_model_finds_planted_signal(spark):
    fact, customers, products = _tables(spark.newSession())
    model = train_risk_model(order_features(fact, customers, products))
    assert model.holdout_auc is not None and model.holdout_auc > 0.8


def test_every_open_order_is_scored(spark):
    fact, customers, products = _tables(spark.newSession())
    scored = score_open_orders(fact, customers, products).collect()
    open_ids = {r["order_id"] for r in fact.collect() if r["status"].lower() in
                ("pending", "processing")}
    assert {r["order_id"] for r in scored} == open_ids
    assert all(0.0 <= r["cancel_risk"] <= 1.0 for r in scored)
