"""Shared classifier helpers for selecting training labels, fitting, saving and scoring."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, stack

from logtally.sources.reports import new_output
from logtally.sources.scratch import stage


def count_training_labels(labels: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Count positive (``yes``) and negative (``no``) labels per key, excluding any key that has a holdout row."""
    return (
        labels.groupBy(key_col)
        .agg(
            count_if(label_col).alias("yes"),
            count_if(~col(label_col)).alias("no"),
            F.max("holdout").alias("is_held_out"),
        )
        .filter(~col("is_held_out"))
        .drop("is_held_out")
    )


def train(
    examples: DataFrame, vectorizer: Transformer, reg_param: float, model_dir: str
) -> None:
    """Fit a logistic regression weighted by the ``yes`` and ``no`` counts, and save it with its ``vectorizer``.

    One all-zero example per class acts as a prior, so that too few labels produce a neutral model instead of
    an error.
    """
    defaults = {
        field.name: (array() if field.dataType.typeName() == "array" else lit(0)).cast(
            field.dataType
        )
        for field in examples.schema
    }
    prior = examples.sparkSession.range(1, numPartitions=1).withColumns(
        {**defaults, "yes": lit(1), "no": lit(1)}
    )
    label_weights = stack(lit(2), lit(1.0), "yes", lit(0.0), "no").alias(
        "label", "weight"
    )
    weighted = (
        examples.unionByName(prior.drop("id"))
        .select("*", label_weights)
        .filter(col("weight") > 0)
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=reg_param, maxIter=25, tol=1e-4
    )
    model = PipelineModel(
        [vectorizer, regression.fit(vectorizer.transform(stage(weighted)))]
    )
    with new_output(examples.sparkSession, model_dir) as staging_dir:
        model.save(staging_dir)


def score(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Add the saved model's positive-class probability as ``output_col``."""
    scored = PipelineModel.load(model_dir).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
