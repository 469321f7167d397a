"""A majority-vote classifier that predicts from the most specific feature value seen in training.

Training is a grouped count and the model is a DataFrame, so neither has to fit in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from feedworks.operators.joins import lookup_join


def fit(
    training_df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Build a model holding the most frequent label for each value of each string feature.

    Ties go to the smallest label. ``features`` are ordered from most specific to most general, and
    ``level`` is their index. An extra level holds the most frequent label overall. Identical rows
    are aggregated before features are computed, so ``training_df`` should contain only the required
    columns.
    """
    feature_values = array(*features, lit(None).cast("string"))
    votes_df = (
        training_df.dropna(subset=label_col)
        .groupBy(training_df.columns)
        .count()
        .select(
            posexplode(feature_values).alias("level", "feature"), label_col, "count"
        )
        .groupBy("level", "feature", col(label_col).alias("label"))
        .agg(F.sum("count").alias("count"))
    )
    return majority_vote(votes_df, ["level", "feature"], "label")


def majority_vote(
    votes_df: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return each group's winning label, total votes (``examples``) and winning share (``agreement``)."""
    return votes_df.groupBy(*group_cols).agg(
        min_by(label_col, struct(-col("count"), label_col)).alias(label_col),
        F.sum("count").alias("examples"),
        (F.max("count") / F.sum("count")).alias("agreement"),
    )


def predict_labels(
    df: DataFrame,
    model_df: DataFrame,
    features: Sequence[Column],
    output_col: str,
    fallback: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the label of the first feature whose value is in the model.

    Rows with no match get ``fallback``, which defaults to the most frequent label overall.
    """
    result_df = df.withColumn(output_col, lit(None).cast("string"))
    for level, feature in enumerate(features):
        lookup_df = model_df.where(col("level") == level).selectExpr(
            "feature _feature", "label _vote"
        )
        keyed_df = result_df.withColumn("_feature", when(isnull(output_col), feature))
        result_df = lookup_join(keyed_df, lookup_df, ["_feature"]).withColumn(
            output_col, coalesce(output_col, "_vote")
        )
        result_df = result_df.drop("_feature", "_vote")
    majority_label = (
        model_df.where(col("level") == len(features)).select("label").scalar()
    )
    default_label = majority_label if fallback is None else lit(fallback)
    return result_df.withColumn(output_col, coalesce(output_col, default_label))


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return a single row with the ``labelled`` row count and the fraction predicted correctly."""
    is_correct = (col(label_col) == col(prediction_col)).cast("double")
    return df.agg(count(label_col).alias("labelled"), avg(is_correct).alias("accuracy"))
