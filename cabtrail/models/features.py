"""Feature preparation helpers shared by the Spark ML models."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, lit


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to a Spark ML vector."""
    return df.withColumn("features", array_to_vector(col("features")))


def add_prior_examples(
    examples: DataFrame, n_features: int, *labels: float
) -> DataFrame:
    """Add one example of negligible weight per label, so that fitting succeeds on empty input."""
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), n_features), explode(lit(list(labels))), lit(1e-6)
    )
    return with_feature_vector(
        examples.select("features", "label", "weight").union(prior)
    )
