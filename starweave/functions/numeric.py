"""Money and margin rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MARGIN_LIMIT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def profit_margin(price, cost) -> Column:
    """Margin percent ``(price - cost) / price * 100`` rounded to two places.

    The arithmetic runs in IEEE doubles in exactly that order. The result is rounded from the
    exact binary value, ties to even, which is what ``format_number`` does; neither ``round`` nor
    ``bround`` agrees on all inputs. NULL price or cost gives NULL; a price of zero or below gives
    0.0. Negative margins stay.
    """
    price, cost = _col(price), _col(cost)
    p = price.cast("double")
    c = cost.cast("double")
    x = (p - c) / p * F.lit(100.0)
    rounded = F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")
    return (F.when(price.isNull() | cost.isNull(), F.lit(None).cast("double"))
            .when(p <= 0, F.lit(0.0))
            .otherwise(rounded))


def margin_to_decimal(margin) -> Column:
    """Store a margin as DECIMAL(5,2); NULL when it is NULL or beyond +-999.99."""
    m = _col(margin)
    return F.when(F.abs(m) <= MARGIN_LIMIT, m.cast("decimal(5,2)"))


def clamp_negative_amount(amount) -> Column:
    """Negative totals become 0.00; zero, positive and NULL totals pass unchanged."""
    a = _col(amount)
    return F.when(a < 0, F.lit(0).cast("decimal(10,2)")).otherwise(a).cast("decimal(10,2)")


def order_total(unit_price, quantity) -> Column:
    """Exact ``unit_price * quantity`` as DECIMAL(10,2); NULL when an operand is NULL or the
    product does not fit."""
    return (_col(unit_price) * _col(quantity)).try_cast("decimal(10,2)")
