"""Carton weight model: learn recorded weights, fill in the missing ones.

Features come from the carton and its contents: estimated weight, units,
line count and the bill-of-materials weight of the contents (ounces to
pounds).  A linear model is fitted with Spark ML's normal-equation solver,
which aggregates the Gram matrix across the cluster in one pass.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow.operators.shipments import bom_per_pack, distinct_lines

FEATURES = ("estimated_weight_f", "units_f", "lines_f", "bom_pounds_f")


def carton_features(cartons: DataFrame, carton_lines: DataFrame, item_bom: DataFrame) -> DataFrame:
    """One row per carton with its numeric features (0 where a carton has no lines)."""
    lines = distinct_lines(carton_lines)
    per = lines.join(bom_per_pack(item_bom), "item_id", "left").groupBy("lpn_id").agg(
        F.sum("size_value").cast("double").alias("units"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        (F.sum(F.col("size_value") * F.col("unit_weight")).cast("double") / 16.0).alias("bom_pounds"),
    )
    j = cartons.select("lpn_id", "tc_lpn_id", "weight", "estimated_weight").join(per, "lpn_id", "left")
    return j.select(
        "lpn_id", "tc_lpn_id", "weight",
        F.coalesce(F.col("estimated_weight").cast("double"), F.lit(0.0)).alias("estimated_weight_f"),
        F.coalesce("units", F.lit(0.0)).alias("units_f"),
        F.coalesce("lines", F.lit(0.0)).alias("lines_f"),
        F.coalesce("bom_pounds", F.lit(0.0)).alias("bom_pounds_f"),
    )


def fit_weight_model(features: DataFrame):
    """Linear model of recorded weight on the carton features."""
    train = features.filter(F.col("weight").isNotNull()).withColumn("label", F.col("weight").cast("double"))
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    return LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-6).fit(vec)


def predict_weights(features: DataFrame, model) -> DataFrame:
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    return model.transform(vec)


def carton_weight_model(cartons: DataFrame, carton_lines: DataFrame, item_bom: DataFrame) -> DataFrame:
    """Every carton with its recorded weight and the model's prediction.

    ``weight_used`` is the recorded weight, or the prediction (never below
    zero, two decimals) for cartons with none recorded.
    """
    feats = carton_features(cartons, carton_lines, item_bom).cache()
    model = fit_weight_model(feats)
    pred = predict_weights(feats, model)
    p = F.greatest(F.col("prediction"), F.lit(0.0)).cast("decimal(9,2)")
    return pred.select(
        "lpn_id",
        "tc_lpn_id",
        "weight",
        p.alias("predicted_weight"),
        F.col("weight").isNull().alias("imputed"),
        F.coalesce(F.col("weight"), p).alias("weight_used"),
    )
