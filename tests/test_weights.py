"""The carton weight model predicts held-out recorded weights."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartonflow.operators import weights
from cartonflow.sources.tables import Tables


def test_held_out_accuracy(spark, sf001):
    t = Tables(spark, sf001)
    feats = weights.carton_features(t.cartons, t.carton_lines, t.item_bom).cache()
    known = feats.filter(F.col("weight").isNotNull())
    # Deterministic split by carton id: one in five cartons is held out.
    held = F.abs(F.xxhash64("lpn_id")) % 5 == 0
    model = weights.fit_weight_model(known.filter(~held))
    test = weights.predict_weights(known.filter(held), model)
    mean = known.filter(~held).agg(F.avg(F.col("weight").cast("double"))).first()[0]
    row = test.agg(
        F.avg(F.abs(F.col("prediction") - F.col("weight").cast("double"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("weight").cast("double"))).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n > 100
    assert row.mae < 0.5 * row.base


def test_every_carton_gets_a_weight(spark, sf001):
    t = Tables(spark, sf001)
    out = weights.carton_weight_model(t.cartons, t.carton_lines, t.item_bom)
    assert out.count() == t.cartons.count()
    assert out.filter(F.col("weight_used").isNull()).count() == 0
    assert out.filter(~F.col("imputed") & (F.col("weight_used") != F.col("weight"))).count() == 0
