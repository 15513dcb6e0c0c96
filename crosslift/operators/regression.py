"""The effect by least squares, plain and adjusted for what customers held before.

All that a fit needs are sums of products of its variables. These come from one aggregation
over the customers; the equations, one per variable, are then solved with exact fractions, so
variables that follow from others are recognised for certain.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.operators.gains import held_items
from crosslift.operators.reports import ARM

ADJUSTED_SCHEMA = "adjustment string, customers bigint, effect double, standard_error double, lower double, upper double"


def _fit(products: dict[tuple[int, int], int], others: Sequence[int], arm: int, outcome: int, n: int) -> tuple[float | None, float | None]:
    """(coefficient of `arm`, its standard error) in the fit of `outcome` on `others` and `arm`.

    `products` has the sum of products of every two variables, the lower one first.
    """
    order = [*others, arm, outcome]
    m = [[Fraction(products.get((min(i, j), max(i, j)), 0)) for j in order] for i in order]
    rank = 0
    for i in range(len(others)):
        if not m[i][i]:
            continue  # constant, or given by the variables before it
        rank += 1
        for r in range(i + 1, len(m)):
            factor = m[r][i] / m[i][i]
            if factor:
                m[r] = [a - factor * b for a, b in zip(m[r], m[i], strict=True)]
    own, shared, left = m[-2][-2], m[-2][-1], m[-1][-1]
    if not own:
        return None, None
    freedom = n - rank - 1
    residual = left - shared * shared / own
    return float(shared / own), math.sqrt(residual / freedom / own) if freedom > 0 else None


def covariate_adjusted_effect(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The arms' difference in items gained per customer: as it is ('none'), and with the
    pre-month items as further regressors ('pre_items').

    `month` is the customer-month mart of snapshots that are unique per customer and month. The
    errors assume equal residual variance; the interval is 1.96 of them to either side.
    """
    pre, post = F.col("base_month") == cfg.pre_month, F.col("base_month") == cfg.post_month
    n = F.col("satisfied_item_count")
    customers = month.groupBy("customer_id", ARM).agg(
        held_items(cfg, cfg.pre_month).alias("_held"), (F.sum(F.when(post, n)) - F.sum(F.when(pre, n))).cast("long").alias("_gain")
    )
    alike = customers.filter("_gain is not null").groupBy(ARM, "_held", "_gain").agg(F.count(F.lit(1)).alias("_n"))
    flags = len(cfg.items)
    arm, outcome = flags + 1, flags + 2
    held = [F.col("_held").bitwiseAND(F.lit(1 << i)) != 0 for i in range(flags)]
    values = [F.lit(1), *[h.cast("int") for h in held], F.col(ARM), F.col("_gain")]
    variables = F.array(*[F.struct(F.lit(i).alias("i"), v.cast("long").alias("v")) for i, v in enumerate(values)])
    present = alike.select("_n", F.filter(variables, lambda x: x["v"] != 0).alias("_x"))
    pairs = present.select("_n", "_x", F.explode("_x").alias("a")).select("_n", "a", F.explode("_x").alias("b")).filter("a.i <= b.i")
    sums = pairs.groupBy(F.col("a.i").alias("i"), F.col("b.i").alias("j")).agg(F.sum(F.col("_n") * F.col("a.v") * F.col("b.v")).alias("s"))
    products = {(r.i, r.j): r.s for r in sums.collect()}  # one row per two variables
    total = products.get((0, 0), 0)
    rows = []
    for name, others in (("none", [0]), ("pre_items", [0, *range(1, flags + 1)])):
        effect, error = _fit(products, others, arm, outcome, total)
        reach = None if error is None else 1.96 * error
        rows.append((name, total, effect, error, *([None, None] if reach is None else [effect - reach, effect + reach])))
    return month.sparkSession.createDataFrame(rows, ADJUSTED_SCHEMA)
