"""Total fares learned from a flight's other details.

Fares are made of factors: a business seat or a peak season multiplies what a
route costs. So a linear regression learns the logarithm of the fare, with one
weight for each label and for each route within a class.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FARE = "total_fare_reported_bdt"
FEATURES = 1 << 15
PENALTY = 1e-4
LABELS = ["route", "class", "season", "route_class", "class_season", "carrier", "stops", "aircraft", "booked_by", "lead"]


def _details(rows: DataFrame) -> DataFrame:
    """The labels that fares depend on; a NULL is a label of its own."""
    text = lambda c: F.coalesce(F.upper(F.col(c).cast("string")), F.lit("unknown"))
    route = F.concat_ws(">", text("source_code"), text("destination_code"))
    days = F.col("days_before_departure")
    return rows.select(
        "*", route.alias("route"), text("travel_class").alias("class"), text("seasonality").alias("season"),
        F.concat_ws("/", route, text("travel_class")).alias("route_class"), F.concat_ws("/", text("travel_class"), text("seasonality")).alias("class_season"),
        text("airline").alias("carrier"), text("stopovers").alias("stops"), text("aircraft_type").alias("aircraft"), text("booking_source").alias("booked_by"),
        F.coalesce(F.when(days < 15, days.cast("string")).when(days.isNotNull(), F.concat(F.lit("week "), F.floor(days / 7))), F.lit("unknown")).alias("lead"),
        F.log1p(F.greatest(F.coalesce(F.col("duration_hrs").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_duration"),
    )


def predict_fares(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add `predicted_fare_bdt` to the rows of `wanted`, learned from `training` alone.

    Labels that training never saw add nothing to a prediction. Predictions stay
    within the range of the fares learned from, so they are finite and above 0;
    without any training row they are 1.
    """
    known = training.where(F.col(FARE) > 0).withColumn("log_fare", F.log(F.col(FARE).cast("double")))
    lowest, highest = known.agg(F.min("log_fare"), F.max("log_fare")).first()
    if lowest is None or lowest == highest:
        return wanted.withColumn("predicted_fare_bdt", F.lit(1.0 if lowest is None else math.exp(lowest)))
    hasher = FeatureHasher(inputCols=[*LABELS, "log_duration"], outputCol="features", numFeatures=FEATURES)
    model = LinearRegression(labelCol="log_fare", regParam=PENALTY, solver="l-bfgs", maxIter=60, standardization=False, predictionCol="log_prediction").fit(
        hasher.transform(_details(known)).select("features", "log_fare")
    )
    fare = F.exp(F.least(F.greatest("log_prediction", F.lit(lowest)), F.lit(highest)))
    return model.transform(hasher.transform(_details(wanted))).select(*wanted.columns, fare.alias("predicted_fare_bdt"))
