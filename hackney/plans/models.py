"""Learned models over the cleaned trips, trained and applied with Spark ML.

Training runs distributed (gradient and moment sums are tree-aggregated
across tasks); features are built with Spark expressions and the
categorical ids are indexed and one-hot encoded, so nothing is collected to
the driver but model coefficients and a handful of summary numbers. The
training input is written as a table before fitting, so each optimiser pass reads
stored features instead of re-cleaning the raw files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.labels import hour_start, ntz_literal, seconds_between, weekday_number
from hackney.plans.fares import money_trips
from hackney.plans.trips import ALL_SERVICES, DEFAULT_YEAR, all_trips, cleaned_service
from hackney.session import checkpoint_root, staged_table

SEED = 7


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(
            StringIndexer(inputCol=f"{c}_s", outputCol=f"{c}_i", handleInvalid="keep")
        )
        stages.append(
            OneHotEncoder(inputCol=f"{c}_i", outputCol=f"{c}_v", handleInvalid="keep")
        )
    return stages


def fare_features(trips: DataFrame) -> DataFrame:
    """Distance, minutes, and rate code, hour and locations as category text."""
    minutes = seconds_between("pickup_time", "dropoff_time") / 60.0
    return trips.select(
        "*",
        minutes.alias("minutes"),
        F.coalesce(F.col("rate_code_id").cast("string"), F.lit("none")).alias("rate_code_s"),
        F.hour("pickup_time").cast("string").alias("hour_s"),
        F.coalesce(F.col("pickup_location_id").cast("string"), F.lit("none")).alias("pickup_s"),
        F.coalesce(F.col("dropoff_location_id").cast("string"), F.lit("none")).alias("dropoff_s"),
    )


def fare_pipeline(categorical: list[str]) -> Pipeline:
    assembler = VectorAssembler(
        inputCols=["distance", "minutes", *[f"{c}_v" for c in categorical]], outputCol="features"
    )
    model = LinearRegression(
        featuresCol="features", labelCol="fare", regParam=0.001, elasticNetParam=0.0, maxIter=100
    )
    return Pipeline(stages=[*_categorical(categorical), assembler, model])


def usable_for_fares(trips: DataFrame, max_miles: float = 100.0, max_hours: float = 3.0) -> DataFrame:
    seconds = seconds_between("pickup_time", "dropoff_time")
    return trips.where(
        (F.col("distance") <= max_miles)
        & F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & (seconds > 0)
        & (seconds <= max_hours * 3600)
    )


def fare_regression(
    spark: SparkSession,
    folder: str,
    last_training_month: str = "2019-10",
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Train a fare model on earlier months of yellow trips; report its error on later ones.

    The model is a linear regression on distance, minutes and one-hot rate
    code, pickup hour and both locations; the baseline predicts the mean
    training fare.
    """
    usable = usable_for_fares(cleaned_service(spark, folder, "yellow", year))
    categorical = ["rate_code", "hour", "pickup", "dropoff"]
    trips = staged_table(
        fare_features(usable).select(
            "source_month", "fare", "distance", "minutes", *[f"{c}_s" for c in categorical]
        ),
        "fare-features",
    )
    train = trips.where(F.col("source_month") <= last_training_month)
    test = trips.where(F.col("source_month") > last_training_month)
    model = fare_pipeline(categorical).fit(train)
    mean_fare = train.agg(F.avg("fare")).collect()[0][0]
    scored = model.transform(test)
    return scored.agg(
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("fare") - F.lit(mean_fare), 2))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.pow(F.col("fare") - F.col("prediction"), 2))).alias("rmse"),
    )


def fare_anomaly_scores(
    spark: SparkSession, folder: str, threshold: float = 6.0, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Score each green and yellow trip for how unusual its fare is.

    A linear model of fare on distance, minutes and rate code gives the
    expected fare. The score is the absolute residual over a robust scale,
    1.4826 times the approximate median absolute residual of the trip's rate
    code, so one badly metered trip cannot hide others. Trips without both
    times get no score.
    """
    trips = money_trips(
        spark,
        folder,
        ["source_month", "pickup_time", "dropoff_time", "pickup_location_id",
         "dropoff_location_id", "rate_code_id", "distance", "fare"],
        year,
    )
    featured = staged_table(
        fare_features(trips).select(
            "service", "source_month", "pickup_time", "dropoff_time", "rate_code_id",
            "distance", "fare", "minutes", "rate_code_s",
        ),
        "fare-features",
    )
    timed = featured.where(F.col("minutes").isNotNull())
    model = fare_pipeline(["rate_code"]).fit(usable_for_fares(timed))
    scored = model.transform(timed).withColumn("residual", F.col("fare") - F.col("prediction"))
    scale = scored.groupBy("rate_code_s").agg(
        (1.4826 * F.percentile_approx(F.abs("residual"), 0.5, 10_000)).alias("scale")
    )
    # A row per rate code. Dealing the trips by code would give most of them to one task.
    scored = scored.join(F.broadcast(scale), "rate_code_s", "left")
    score = F.abs(F.col("residual")) / F.greatest(F.col("scale"), F.lit(0.01))
    out = scored.select(
        "service", "source_month", "pickup_time", "rate_code_id", "distance",
        F.col("minutes").alias("duration_minutes"), "fare",
        F.col("prediction").alias("expected_fare"), score.alias("score"),
    )
    untimed = featured.where(F.col("minutes").isNull()).select(
        "service", "source_month", "pickup_time", "rate_code_id", "distance",
        F.col("minutes").alias("duration_minutes"), "fare",
        F.lit(None).cast("double").alias("expected_fare"), F.lit(None).cast("double").alias("score"),
    )
    return out.unionByName(untimed).withColumn(
        "flagged", F.coalesce(F.col("score") > threshold, F.lit(False))
    )


def zone_hour_demand_forecast(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Forecast each location's hourly pickups in the year's last month from earlier months.

    The model is a weekly profile: for every location, weekday and hour, the
    mean pickups per such hour over the earlier months of the year, hours
    without trips counting as zero. Every location has a row for each hour of
    December, with the profile value of its weekday and hour; the actual
    pickups are joined for comparison.
    """
    first = dt.datetime(year, 1, 1)
    cut = dt.datetime(year, 12, 1)
    after = dt.datetime(year + 1, 1, 1)
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(
        F.col("pickup_location_id").isNotNull()
        & (F.col("pickup_time") >= ntz_literal(first))
        & (F.col("pickup_time") < ntz_literal(after))
    )
    hourly = trips.groupBy("pickup_location_id", hour_start("pickup_time").alias("hour_start")).agg(
        F.count("*").alias("trips")
    )
    # Read three times, for the profile, the locations and the actual pickups.
    hourly = staged_table(hourly, "hourly-pickups")
    hours = spark.range(0, int((after - first).total_seconds() // 3600)).select(
        (ntz_literal(first) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start")
    ).select(
        "hour_start",
        weekday_number("hour_start").alias("weekday"),
        F.hour("hour_start").alias("hour"),
        (F.col("hour_start") >= ntz_literal(cut)).alias("forecast"),
    )
    # At most 7 x 24 rows: one per weekday and hour.
    slots = hours.where(~F.col("forecast")).groupBy("weekday", "hour").agg(F.count("*").alias("slots"))
    training = (
        hourly.where(F.col("hour_start") < ntz_literal(cut))
        .select(
            "pickup_location_id",
            weekday_number("hour_start").alias("weekday"),
            F.hour("hour_start").alias("hour"),
            "trips",
        )
        .groupBy("pickup_location_id", "weekday", "hour")
        .agg(F.sum("trips").alias("trips"))
    )
    profile = (
        training.join(F.broadcast(slots), ["weekday", "hour"])
        .select("pickup_location_id", "weekday", "hour", (F.col("trips") / F.col("slots")).alias("rate"))
    )
    # Every hour of the last month for every location, also those without trips.
    last = after - dt.timedelta(hours=1)
    every_hour = F.sequence(ntz_literal(cut), ntz_literal(last), F.expr("INTERVAL 1 HOUR"))
    grid = (
        hourly.select("pickup_location_id")
        .distinct()
        .select("pickup_location_id", F.explode(every_hour).alias("hour_start"))
        .withColumns({"weekday": weekday_number("hour_start"), "hour": F.hour("hour_start")})
    )
    forecast = grid.join(profile, ["pickup_location_id", "weekday", "hour"], "left").select(
        "pickup_location_id", "hour_start", F.col("rate").alias("forecast_trips")
    )
    actual = hourly.where(F.col("hour_start") >= ntz_literal(cut))
    return forecast.join(actual, ["pickup_location_id", "hour_start"], "left").select(
        "pickup_location_id",
        "hour_start",
        F.coalesce("forecast_trips", F.lit(0.0)).alias("forecast_trips"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"),
    )


def zone_clusters_by_hourly_profile(
    spark: SparkSession, folder: str, k: int = 4, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Cluster pickup locations by the shape of their hourly pickup profile.

    Each location's profile is its share of pickups in each of the 24 hours;
    k-means groups similar shapes. Every location with a pickup time gets a
    cluster, however few its pickups.
    """
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(
        F.col("pickup_location_id").isNotNull() & F.col("pickup_time").isNotNull()
    )
    hourly = trips.groupBy("pickup_location_id", F.hour("pickup_time").alias("hour")).agg(
        F.count("*").alias("n")
    )
    counts = hourly.groupBy("pickup_location_id").agg(
        F.sum("n").alias("trips"),
        *[F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)).alias(f"c{h}") for h in range(24)],
    )
    shares = counts.select(
        "pickup_location_id",
        "trips",
        *[(F.col(f"c{h}") / F.col("trips")).alias(f"h{h}") for h in range(24)],
    )
    checkpoint_root(spark)
    shares = shares.checkpoint(eager=True)
    features = VectorAssembler(inputCols=[f"h{h}" for h in range(24)], outputCol="features").transform(shares)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    peak = F.array_position(
        F.col("arr"), F.array_max(F.col("arr"))
    ) - 1
    return clustered.select(
        "pickup_location_id",
        "trips",
        F.col("cluster").cast("int").alias("cluster"),
        vector_to_array("features").alias("arr"),
    ).select("pickup_location_id", "trips", "cluster", peak.cast("int").alias("peak_hour"))
