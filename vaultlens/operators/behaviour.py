"""Groups of customers who use the bank alike, by deposits, loans and activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import Tables
from .cleaning import distinct_transactions
from .positions import customer_positions

MEASURES = ("deposits", "loan_total", "num_transactions")
AXES = ("x", "y", "z")
#: Searches from different starts, of which the tightest grouping is taken.
STARTS = 4


def usage(t: Tables) -> DataFrame:
    """One row per customer: deposits, loan_total and num_transactions.

    Transactions are counted per account before accounts meet their owners.
    """
    counts = distinct_transactions(t.transactions, ["account_id"]).groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    owned = counts.join(t.accounts.select("account_id", "customer_id"), "account_id")
    activity = owned.groupBy("customer_id").agg(F.sum("n").alias("num_transactions"))
    positions = customer_positions(t).select("customer_id", "deposits", "loan_total")
    return positions.join(activity, "customer_id", "left").fillna({"num_transactions": 0})


def _scaled(rows: DataFrame) -> list[Column]:
    """The measures as logarithms with mean 0 and deviation 1 over all rows; 0 where constant."""
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in MEASURES]
    found = rows.agg(*[f(x) for x in logs for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    scaled = []
    for i, x in enumerate(logs):
        mean, deviation, least, most = found[4 * i : 4 * i + 4]
        scaled.append(F.lit(0.0) if least == most else (x - mean) / deviation)
    return scaled


def group_centres(points: DataFrame, k: int) -> list[Sequence[float]]:
    """Up to ``k`` centres with the least squared distance from the points (columns x, y, z) to the nearest one.

    Equal points are merged and weighted. With at most ``k`` different points, they are the centres.
    """
    merged = points.groupBy(*AXES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    different = merged.select(*AXES).limit(k + 1).collect()
    if len(different) <= k:
        return [tuple(p) for p in different]
    vectors = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(merged).select("features", "weight").cache()
    try:
        tries = [KMeans(k=k, seed=seed, maxIter=50, weightCol="weight").fit(vectors) for seed in range(STARTS)]
    finally:
        vectors.unpersist()
    return [tuple(map(float, c)) for c in min(tries, key=lambda m: m.summary.trainingCost).clusterCenters()]


def behaviour_groups(t: Tables, k: int = 6) -> DataFrame:
    """Every customer with one of ``k`` groups of alike customers, numbered from the largest on.

    Customers are compared by the logarithms of their deposits, loans and number of transactions,
    each scaled to the same spread; negative amounts count as 0. Country and segment play no part.
    """
    rows = usage(t).checkpoint()
    points = rows.select("*", *[c.alias(axis) for c, axis in zip(_scaled(rows), AXES, strict=True)])
    distances = [
        F.struct(sum((F.col(axis) - F.lit(at)) ** 2 for axis, at in zip(AXES, centre, strict=True)).alias("distance"), F.lit(i).alias("centre"))
        for i, centre in enumerate(group_centres(points, k))
    ]
    if not distances:
        return rows.withColumn("group_no", F.lit(1))
    nearest = points.select("customer_id", *MEASURES, F.array_min(F.array(*distances))["centre"].alias("centre"))
    sizes = nearest.groupBy("centre").count().orderBy(F.desc("count"), "centre").collect()
    numbers = F.create_map(*[F.lit(x) for number, row in enumerate(sizes, 1) for x in (row["centre"], number)])
    return nearest.select("customer_id", *MEASURES, numbers[F.col("centre")].alias("group_no"))
