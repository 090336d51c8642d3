"""Training of the step-detection model on the curated training table.

The step trainer measures the distance to the walker's foot; the model
learns to estimate that distance from the phone's acceleration at the same
instant, so that a phone alone can later detect steps. Training runs as a
Spark ML pipeline: the features are assembled per row, and the linear model
is fitted by distributed aggregation over all partitions.

Rows repeated by the pairing (nothing in the training table is
deduplicated) are collapsed first so that no reading weighs more than once.
Rows without all three axes cannot be featurised and are left out of the
fit. What is left is stored once, since fitting and evaluation read it many
times. The split into training and held-out rows hashes each row, so it is
the same on every run and every cluster size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.plans.zones import checkpointed

FEATURES = ["x", "y", "z", "magnitude"]
LABEL = "distancefromobject"
HOLDOUT_BUCKETS = 5


@dataclass
class TrainedModel:
    """The fitted pipeline and its evaluation on held-out rows."""

    model: PipelineModel | None
    metrics: DataFrame


def step_features(training_table: DataFrame) -> DataFrame:
    """Distinct training rows with the motion features and the label."""
    rows = training_table.distinct().where(F.col(LABEL).isNotNull())
    magnitude = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    return rows.withColumn("magnitude", magnitude).withColumn(
        "_holdout", F.pmod(F.xxhash64(F.lower("user")), F.lit(HOLDOUT_BUCKETS)) == 0
    )


def step_detector_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Assemble and scale the motion features, then fit a regularised linear model."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="skip"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction", regParam=reg_param),
        ]
    )


def train_step_detector(training_table: DataFrame, model_path: str | None = None, reg_param: float = 0.01) -> TrainedModel:
    """Fit on about four fifths of the people, evaluate on the others against a mean predictor.

    Metrics, as ``(metric, value)`` rows: training and held-out row counts,
    held-out RMSE, MAE and R² of the model, and the held-out RMSE of always
    predicting the training mean. A metric that lacks rows to be computed from
    is NULL, and without training rows there is no model. The model is saved to ``model_path`` when
    given.
    """
    data = step_features(training_table)
    usable = checkpointed(data.dropna(subset=FEATURES).select(*FEATURES, LABEL, "_holdout"))
    train = usable.where(~F.col("_holdout"))
    test = usable.where(F.col("_holdout"))
    counts = usable.agg(
        F.count_if(~F.col("_holdout")).alias("train_rows"), F.count_if(F.col("_holdout")).alias("test_rows")
    ).first()
    values = [("train_rows", float(counts["train_rows"])), ("test_rows", float(counts["test_rows"]))]
    schema = "metric string, value double"
    if not counts["train_rows"]:
        values += [(name, None) for name in ("test_rmse", "test_mae", "test_r2", "baseline_rmse")]
        return TrainedModel(None, training_table.sparkSession.createDataFrame(values, schema))
    model = step_detector_pipeline(reg_param).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction")
    mean_label = train.agg(F.avg(LABEL)).first()[0]
    baseline = test.select(F.sqrt(F.avg(F.pow(F.col(LABEL) - F.lit(mean_label or 0.0), 2))).alias("rmse")).first()["rmse"]
    for name in ("rmse", "mae", "r2"):
        value = evaluator.evaluate(scored, {evaluator.metricName: name}) if counts["test_rows"] else None
        values.append((f"test_{name}", value))
    values.append(("baseline_rmse", float(baseline) if baseline is not None else None))
    metrics = training_table.sparkSession.createDataFrame(values, schema)
    return TrainedModel(model, metrics)
