"""A review sentiment model: predict a review's vote from its text.

Tokens are those of the keyword jobs (Han bigrams and lower-cased letter
runs). Features are hashed term frequencies scaled by IDF; the classifier is
logistic regression. All stages are Spark ML, trained and applied as
distributed jobs; the split into training and held-out reviews is a stable
hash of the review id, so it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludus.operators.keywords import review_tokens

HELD_OUT_BUCKETS = 5  # one review in five is held out


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.where(~F.col("masked")).select(
        "review_id", "appid", "positive",
        review_tokens(F.col("comments")).alias("tokens"),
        F.col("positive").cast("double").alias("label"),
        (F.pmod(F.xxhash64("review_id"), F.lit(HELD_OUT_BUCKETS)) == 0).alias("held_out"),
    )


def sentiment_pipeline(num_features: int = 1 << 16, reg: float = 0.3, iterations: int = 30) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations),
        ]
    )


def review_sentiment_model(reviews: DataFrame, **params) -> DataFrame:
    """Train on the non-held-out reviews; return predictions for the held-out
    ones: (review_id, appid, positive, predicted, probability)."""
    data = labelled_reviews(reviews)
    model = sentiment_pipeline(**params).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select(
        "review_id", "appid", "positive", (F.col("prediction") == 1.0).alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )
