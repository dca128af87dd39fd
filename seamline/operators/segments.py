"""Tailor segments from roster attributes with Spark ML: an unsupervised
three-way grouping (k-means on standardized attributes), and a classifier
that learns the hand-given segment labels and labels every line."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (Imputer, IndexToString, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import config as C

NUMERIC_FEATURES = ["distance_km", "age", "neat", "punctual", "high_volume", "committed", *C.SPEED_COLUMNS,
                    "mean_speed", "attitude"]
TEXT_FEATURES = ["specialty"]
SEGMENTS = 3
SEED = 7


def _numeric(roster: DataFrame) -> DataFrame:
    """Model inputs: the attributes as doubles plus two summaries the
    segments follow, the mean of the known speeds and the number of good
    ratings (neat, punctual, committed)."""
    known = " + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in C.SPEED_COLUMNS)
    total = " + ".join(f"coalesce({c}, 0D)" for c in C.SPEED_COLUMNS)
    roster = roster.selectExpr(
        "*", f"CASE WHEN {known} > 0 THEN ({total}) / ({known}) END AS mean_speed",
        "CAST(coalesce(neat, 0) + coalesce(punctual, 0) + coalesce(committed, 0) AS DOUBLE) AS attitude")
    return roster.select("row_no", "cluster_label",
                         *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
                         *[_category_text(F.col(c)).alias(c) for c in TEXT_FEATURES])


def _category_text(c):
    """Lower-cased, trimmed category text; missing or blank becomes 'none'."""
    t = F.lower(F.trim(c))
    return F.when(t.isNull() | (t == ""), F.lit("none")).otherwise(t)


def _imputer() -> Imputer:
    return Imputer(inputCols=NUMERIC_FEATURES, outputCols=[f"{c}_f" for c in NUMERIC_FEATURES],
                   strategy="median")


def tailor_segments(roster: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """row_no, segment (0 = fastest mean speed of its members ... k-1) and
    the segment's mean speed. Missing values are filled with the median so
    that no line is dropped."""
    data = _numeric(roster)
    feats = [f"{c}_f" for c in NUMERIC_FEATURES]
    pipe = Pipeline(stages=[
        _imputer(),
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
    ])
    scored = pipe.fit(data).transform(data)
    speed = sum(F.col(f"{c}_f") for c in C.SPEED_COLUMNS) / F.lit(float(len(C.SPEED_COLUMNS)))
    scored = scored.withColumn("_speed", speed)
    order = scored.groupBy("cluster").agg(F.avg("_speed").alias("segment_speed"))
    from pyspark.sql import Window

    order = order.withColumn("segment", (F.row_number().over(
        Window.orderBy(F.col("segment_speed").desc(), F.col("cluster"))) - 1).cast("int"))
    return scored.join(F.broadcast(order), "cluster").select("row_no", "segment", "segment_speed")


def predict_tailor_segment(roster: DataFrame) -> DataFrame:
    """row_no and the predicted segment label for every roster line, from a
    random forest trained on the lines that carry a label."""
    data = _numeric(roster)
    train = data.where(F.col("cluster_label").isNotNull())
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in TEXT_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in TEXT_FEATURES],
                            outputCols=[f"{c}_v" for c in TEXT_FEATURES], handleInvalid="keep")
    labels = StringIndexer(inputCol="cluster_label", outputCol="label").fit(train)
    assemble = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC_FEATURES] + [f"{c}_v" for c in TEXT_FEATURES],
                               outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=10, seed=SEED, featuresCol="features",
                                    labelCol="label")
    model = Pipeline(stages=[_imputer(), *indexers, encoder, assemble, forest]).fit(labels.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="segment", labels=labels.labels)
    return back.transform(model.transform(data)).select("row_no", "segment")
