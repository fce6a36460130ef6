"""Charges that were paid back later.

A refund is a row like its charge with every amount negated. The load drops it, since
its fare is negative, and keeps the charge; the report here leaves such charges out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.money import sum_cents_or_zero
from hackney.plans.trips import prepare
from hackney.specs import DOUBLE, SERVICES, SOURCE_FILE, SOURCE_MONTH, ServiceSpec

DISTANCE = "trip_distance"
FARE = "fare_amount"


def charged_trips(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """The loaded trips of a service, each with whether it was refunded.

    Amounts of rows with a negative fare are negated, so that a refund equals its charge
    in every column. One grouping then drops repeated rows and finds the refunds.
    """
    amounts = {f.raw for f in spec.fields if f.kind == DOUBLE} - {DISTANCE}
    rows = prepare(raw, spec).where((F.col(DISTANCE) > 0) & (F.col(FARE) != 0))
    is_refund = F.col(FARE) < 0
    value = [c for c in rows.columns if c != SOURCE_FILE]
    sides = rows.select(
        *[F.when(is_refund, -F.col(c)).otherwise(F.col(c)).alias(c) if c in amounts else c for c in value],
        is_refund.alias("is_refund"),
    )
    return (
        sides.groupBy(*value)
        .agg(F.bool_or("is_refund").alias("refunded"), F.bool_and("is_refund").alias("only_refund"))
        .where(~F.col("only_refund"))
        .drop("only_refund")
    )


def revenue_after_refunds(raw_by_service: dict[str, DataFrame]) -> DataFrame:
    """Per service and file month: trips, refunded trips, and money with and without them."""
    kept = F.when(~F.col("refunded"), F.col("total_amount"))
    return reduce(
        DataFrame.unionByName,
        [
            charged_trips(raw, SERVICES[service])
            .groupBy(F.lit(service).alias("service"), SOURCE_MONTH)
            .agg(
                F.count("*").alias("trips"),
                F.count_if("refunded").alias("refunded_trips"),
                sum_cents_or_zero("total_amount").alias("gross_amount"),
                sum_cents_or_zero(kept).alias("net_amount"),
            )
            for service, raw in raw_by_service.items()
        ],
    )
