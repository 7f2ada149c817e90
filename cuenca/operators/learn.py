"""Distributed model training with Spark ML.

Features are assembled with Spark ML transformers and the model is fitted by
Spark's distributed logistic regression, so training scales with the cluster and
no data passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_and_score(
    train: DataFrame,
    score: DataFrame,
    label: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit a logistic regression on ``train`` and add ``probability`` of the positive label to ``score``.

    Categorical columns are one-hot encoded (unseen or NULL categories get their
    own slot); numeric columns enter as ``log1p`` of the value plus a
    was-missing flag, which keeps heavy-tailed counts well scaled.
    """
    def prepare(df: DataFrame) -> DataFrame:
        cols = {f"{c}__cat": F.coalesce(F.col(c).cast("string"), F.lit("(missing)")) for c in categorical}
        for c in numeric:
            v = F.col(c).cast("double")
            cols[f"{c}__log"] = F.log1p(F.greatest(F.coalesce(v, F.lit(0.0)), F.lit(0.0)))
            cols[f"{c}__missing"] = v.isNull().cast("double")
        cols["__label"] = F.col(label).cast("double")
        return df.withColumns(cols)

    indexers = [StringIndexer(inputCol=f"{c}__cat", outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in categorical], outputCols=[f"{c}__vec" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in categorical]
        + [f"{c}__log" for c in numeric]
        + [f"{c}__missing" for c in numeric],
        outputCol="__features",
    )
    model_step = LogisticRegression(featuresCol="__features", labelCol="__label", regParam=reg_param, maxIter=100)
    model = Pipeline(stages=[*indexers, encoder, assembler, model_step]).fit(prepare(train))
    scored = model.transform(prepare(score))
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1]).select(
        *score.columns, "probability"
    )
