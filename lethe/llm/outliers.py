"""Multivariate outliers by minimum-covariance-determinant estimates per group.

For each group the estimate is the mean and covariance of the ``CORE`` share of
rows whose covariance has the smallest determinant. It is found by repeated
concentration: estimate, keep the rows nearest by Mahalanobis distance,
estimate again. Every step is a grouped aggregate and a few column expressions.

Groups lie within wider groups, and a group's estimate is averaged with that of
the wider one as if the latter were ``PRIOR_ROWS`` more rows. A small group is
thus judged mostly by its surroundings, a large one by itself, and one more row
never makes a sudden difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.tables import store

# Up to about this share of a group can be junk without passing for its core.
CORE = 0.5
# Steps of concentration for the groups that rows are judged by, and for the wider ones around them.
STEPS, WIDER_STEPS = 4, 1
PRIOR_ROWS = 200


def _moments(core: DataFrame, group: str, wider: str | None, prior: DataFrame | None, count: int) -> DataFrame:
    """Per group: the mean (``m_i``) and covariance (``c_i_j``) of its core, averaged with the wider group's."""
    n = range(count)
    means = [F.avg(f"v_{i}").alias(f"m_{i}") for i in n]
    products = [F.covar_pop(f"v_{i}", f"v_{j}").alias(f"c_{i}_{j}") for i in n for j in range(i + 1)]
    names = [f"m_{i}" for i in n] + [f"c_{i}_{j}" for i in n for j in range(i + 1)]
    found = core.groupBy(group).agg(*means, *products, F.count("*").alias("rows"), *([F.first(wider).alias(wider)] if wider else []))
    if prior is None:
        return found.select(group, *names)
    around = prior.select(wider, *[F.col(c).alias(f"wide_{c}") for c in names])
    own = F.col("rows") / (F.col("rows") + CORE * PRIOR_ROWS)
    return found.join(around, wider).select(group, *[(own * F.col(c) + (1 - own) * F.col(f"wide_{c}")).alias(c) for c in names])


def _factors(moments: DataFrame, group: str, count: int, floor: float) -> DataFrame:
    """The means with the Cholesky factor of the covariance, as ``l_i_j``.

    ``floor`` is added to each variance, so that a value that hardly varies
    in a group doesn't make tiny differences count.
    """
    out = moments
    for i in range(count):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest + floor, F.lit(floor))) if i == j else rest / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", value)
    return out.select(group, *[f"m_{i}" for i in range(count)], *[f"l_{i}_{j}" for i in range(count) for j in range(i + 1)])


def _distance(rows: DataFrame, factors: DataFrame, group: str, count: int) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the group's estimate."""
    out = rows.join(factors, group)
    for i in range(count):
        rest = F.col(f"v_{i}") - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.select(*rows.columns, _squares(F.col(f"z_{i}") for i in range(count)).alias("distance"))


def _squares(values) -> Column:
    return sum((v * v for v in values), F.lit(0.0))


def robust_distances(rows: DataFrame, groups: list[str], values: list[str], floor: float) -> DataFrame:
    """Add ``distance`` to rows with numeric ``values`` (never null).

    ``groups`` are columns (never null) that name each row's groups, from the
    widest to the narrowest, each within the one before it.

    Figures of the groups are stored before they are joined: their size is then
    known, and rows aren't shuffled by group to meet a few of them.
    """
    count = len(values)
    rows = rows.withColumns({f"v_{i}": F.col(v) for i, v in enumerate(values)})
    prior, wider, near = None, None, rows
    for group in groups:
        middle = rows.groupBy(group).agg(*[F.percentile_approx(f"v_{i}", F.lit(0.5), F.lit(1000)).alias(f"mid_{i}") for i in range(count)])
        away = rows.join(store(middle, "medians"), group)
        near = away.select(*rows.columns, _squares(F.col(f"v_{i}") - F.col(f"mid_{i}") for i in range(count)).alias("distance"))
        for _ in range(STEPS if group == groups[-1] else WIDER_STEPS):
            reach = near.groupBy(group).agg(F.percentile_approx("distance", F.lit(CORE), F.lit(1000)).alias("reach"))
            core = near.join(store(reach, "reach"), group).where("distance <= reach")
            moments = store(_moments(core, group, wider, prior, count), "estimates")
            near = _distance(rows, _factors(moments, group, count, floor), group, count)
        prior, wider = moments, group
    return near.drop(*[f"v_{i}" for i in range(count)])
