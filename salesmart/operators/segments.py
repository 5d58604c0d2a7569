"""Groups of customers with similar buying behaviour.

Customers are described by how recently, how often and for how much they bought. Groups are
found by k-means over a grid of these figures, whose size does not grow with the customers, and
are defined by their centres: later customers can be assigned without regrouping.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency", "frequency", "spend")
# Grid on which centres are found: steps and range in standard deviations, so at most 64,000 cells.
STEPS_PER_DEVIATION = 5
RANGE = 4
ROUNDS = 100


@dataclass(frozen=True)
class Segments:
    """Definition of the groups: how figures are scaled, and the centres in group order.

    `spread` is the measure of how compact they are: squared distances to the own centre's
    group mean, as a share of those to the mean of all customers.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...]
    spread: float


def buying_behaviour(fact: DataFrame) -> DataFrame:
    """customer_id, recency_days, orders and sales of every customer with a line."""
    latest = fact.agg(F.max("order_date")).scalar()
    per_order = fact.groupBy("customer_id", "order_id").agg(F.max("order_date").alias("order_date"), F.sum("sales").alias("sales"))
    return per_order.groupBy("customer_id").agg(
        F.date_diff(latest, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("sales").cast("decimal(28,4)").alias("sales"),
    )


def _figures() -> dict:
    spend = F.greatest(F.col("sales").cast("double"), F.lit(0.0))
    return dict(zip(FEATURES, (F.col("recency_days").cast("double"), F.log1p(F.col("orders").cast("double")), F.log1p(spend))))


def _scaled(means, deviations) -> list:
    return [(figure - F.lit(m)) / F.lit(d) for figure, m, d in zip(_figures().values(), means, deviations)]


def _centres(points: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """Weighted k-means that always takes the same way: each further centre is the worst served point."""
    centres = [np.average(points, axis=0, weights=weights)]
    while len(centres) < groups:
        far = np.min([((points - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(points[int(np.argmax(far * np.sqrt(weights)))])
    centres = np.array(centres)
    for _ in range(ROUNDS):
        own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([np.average(points[own == g], axis=0, weights=weights[own == g]) if (own == g).any() else centres[g] for g in range(groups)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return np.round(centres, 4)


def _nearest(segments_centres, scaled: list):
    """Number of the nearest centre, from 1; of equally near ones the first."""
    distances = [sum((x - F.lit(float(c))) ** 2 for x, c in zip(scaled, centre)) for centre in segments_centres]
    return F.array_position(F.array(*distances), F.least(*distances)).cast("int")


def assign_segments(behaviour: DataFrame, segments: Segments) -> DataFrame:
    """Add `customer_group`, from 1 on, to customers as `buying_behaviour` describes them."""
    return behaviour.withColumn("customer_group", _nearest(segments.centres, _scaled(segments.means, segments.deviations)))


def find_segments(behaviour: DataFrame, groups: int = 5) -> Segments:
    """Find groups, numbered by falling mean sales per customer. Needs that many unlike customers."""
    figures = list(_figures().values())
    totals = behaviour.agg(*(F.avg(f) for f in figures), *(F.stddev_pop(f) for f in figures)).first()
    if totals[0] is None:
        return Segments((0.0,) * 3, (1.0,) * 3, ((0.0,) * 3,), 0.0)
    # Rounded, so that the order in which tasks add up never moves a customer.
    means = tuple(round(x, 6) for x in totals[:3])
    deviations = tuple(round(x, 6) or 1.0 for x in totals[3:])
    scaled = _scaled(means, deviations)
    cell = [F.round(F.least(F.greatest(x, F.lit(-RANGE)), F.lit(RANGE)) * STEPS_PER_DEVIATION).cast("int") for x in scaled]
    cells = behaviour.groupBy(*(c.alias(n) for c, n in zip(cell, FEATURES))).agg(F.count(F.lit(1)).alias("n")).collect()
    table = np.array(sorted(map(tuple, cells)), float)
    centres = _centres(table[:, :3] / STEPS_PER_DEVIATION, table[:, 3], min(groups, len(table))).tolist()

    grouped = behaviour.select("sales", *(x.alias(n) for x, n in zip(scaled, FEATURES)), _nearest(centres, scaled).alias("g"))
    per_group = grouped.groupBy("g").agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("n"), *(F.var_pop(n) for n in FEATURES)
    ).collect()
    by_sales = sorted(per_group, key=lambda r: (-r["sales"] / r["n"], r["g"]))
    within = sum(r["n"] * sum(r[3:]) for r in per_group)
    around = sum(r["n"] for r in per_group) * sum(d > 0 for d in totals[3:])
    return Segments(means, deviations, tuple(tuple(centres[r["g"] - 1]) for r in by_sales), within / around if around else 0.0)
