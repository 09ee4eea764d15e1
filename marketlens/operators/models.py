"""Models: the purchase classifier over behaviour weights and the review text classifier.

Both are MLlib pipelines, so fitting is distributed (each iteration aggregates gradients over the
partitions) and scoring is a plain projection that runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.behavior import MEASURES


def purchase_pipeline(
    features: list[str] | None = None,
    label: str = "label",
    max_iter: int = 10,
    reg_param: float = 0.3,
    elastic_net: float = 0.8,
) -> Pipeline:
    """Assemble the behaviour weights and fit an elastic-net logistic regression.

    The label is never accepted as a feature: a model that sees its answer learns nothing useful.
    """
    features = list(features or MEASURES)
    if label in features:
        raise ValueError(f"the label column {label!r} cannot also be a feature")
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            LogisticRegression(
                featuresCol="features",
                labelCol=label,
                maxIter=max_iter,
                regParam=reg_param,
                elasticNetParam=elastic_net,
            ),
        ]
    )


def misclassified(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose predicted class differs from the label."""
    return scored.where(F.col(label).cast("double") != F.col(prediction))


def text_pipeline(
    text: str = "text",
    label: str = "label",
    num_features: int = 1000,
    max_iter: int = 10,
    reg_param: float = 0.001,
) -> Pipeline:
    """Lower-case whitespace tokens, hashed term counts (no IDF), L2 logistic regression."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol=text, outputCol="words"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            LogisticRegression(
                featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg_param
            ),
        ]
    )


def select_text_model(
    labelled: DataFrame, key: str, buckets: list[int], regularisation: list[float], folds: int = 3, seed: int = 0
) -> tuple[DataFrame, PipelineModel | None]:
    """Cross-validate the text classifier in every setting; also fit the best one on all rows.

    The first result has one row for each setting: ``buckets``, ``regularisation``, the number of
    ``reviews``, the mean ``auc`` over the folds, and whether it was ``chosen``.  A row's fold is a hash of
    its ``key``, so all settings and all reruns share the folds.  With too few rows to fill the folds nothing
    can be compared: the result is empty, and there is no model.
    """
    pipeline = text_pipeline()
    hashing, regression = pipeline.getStages()[1:]
    grid = ParamGridBuilder().addGrid(hashing.numFeatures, buckets).addGrid(regression.regParam, regularisation).build()
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(numBins=0),  # 0 keeps every score apart
        numFolds=folds,
        foldCol="fold",
        parallelism=len(grid),
    )
    folded = labelled.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int"))
    schema = "buckets int, regularisation double, reviews bigint, auc double, chosen boolean"
    if folded.select("fold").distinct().count() < folds:
        return labelled.sparkSession.createDataFrame([], schema), None
    model = validator.fit(folded)
    rows, aucs = labelled.count(), [float(a) for a in model.avgMetrics]
    best = aucs.index(max(aucs))
    tried = [
        (setting[hashing.numFeatures], setting[regression.regParam], rows, auc, n == best)
        for n, (setting, auc) in enumerate(zip(grid, aucs, strict=True))
    ]
    return labelled.sparkSession.createDataFrame(tried, schema), model.bestModel


def save_pipeline(pipeline: Pipeline, model: PipelineModel, unfitted_path: str, fitted_path: str) -> None:
    """Save the unfitted and the fitted pipeline, replacing earlier saves at those paths."""
    pipeline.write().overwrite().save(unfitted_path)
    model.write().overwrite().save(fitted_path)


def load_model(path: str) -> PipelineModel:
    """Load a fitted pipeline, failing with a clear message when nothing is saved at ``path``."""
    try:
        return PipelineModel.load(path)
    except Exception as e:  # the JVM raises several error types for a missing path
        raise FileNotFoundError(f"no saved model at {path}: fit and save one first ({e.__class__.__name__})") from e


def positive_probability(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """Replace the probability vector with P(label = 1) as a double."""
    return scored.withColumn(probability, vector_to_array(F.col(probability)).getItem(1))
