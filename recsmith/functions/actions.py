"""Action-to-rating weightings.

Three weightings are in use, all matched exactly (case and surrounding spaces
count):

* ``batch`` (offline training): purchases 1.0, anything else 0.5, null too;
* ``stream`` (live messages): a closed vocabulary, unknown actions rejected;
* ``graded``: click 1, collect 2, cart 3, purchase 4, unknown rejected.

A purchase is spelt ``pay``, ``buy`` or ``alipay`` depending on the source.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browsing actions and the three spellings of a purchase.
BROWSE_ACTIONS = ("click", "collect", "cart")
PURCHASE_ACTIONS = ("pay", "buy", "alipay")
KNOWN_ACTIONS = BROWSE_ACTIONS + PURCHASE_ACTIONS

# Weights of the graded scheme: click 1, collect 2, cart 3, purchase 4.
GRADED_WEIGHTS = {
    "click": 1.0,
    "collect": 2.0,
    "cart": 3.0,
    "pay": 4.0,
    "buy": 4.0,
    "alipay": 4.0,
}

# Weights of the closed streaming scheme: browsing 0.5, purchase 1.0.
STREAM_WEIGHTS = {
    "click": 0.5,
    "collect": 0.5,
    "cart": 0.5,
    "pay": 1.0,
    "buy": 1.0,
    "alipay": 1.0,
}


def weighted(action: Column, weights: dict[str, float]) -> Column:
    """Rating from a closed table of weights; null for any other action."""
    expr = None
    for name, w in weights.items():
        cond = action == F.lit(name)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return expr


def batch_rating(action: Column) -> Column:
    """Offline weighting: a purchase 1.0, every other value (null too) 0.5."""
    return F.when(action.isin(*PURCHASE_ACTIONS), F.lit(1.0)).otherwise(F.lit(0.5))


def stream_rating(action: Column) -> Column:
    """Closed streaming vocabulary; null marks an action to reject."""
    return weighted(action, STREAM_WEIGHTS)


def graded_rating(action: Column) -> Column:
    """Graded weighting; null marks an action to reject."""
    return weighted(action, GRADED_WEIGHTS)


SCHEMES = {
    "batch": batch_rating,
    "stream": stream_rating,
    "graded": graded_rating,
}
