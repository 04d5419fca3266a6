"""Complaint types learned from the complaints' text.

A naive Bayes model over hashed words is fitted on complaints whose type is
known. Its size does not depend on the number of complaints or words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import draws, text

HELD_OUT_SHARE = 0.2
WORD_BUCKETS = 1 << 16


def with_known_type(complaints: DataFrame, complaint_types: DataFrame, seed: int) -> DataFrame:
    """Adds known_type, the listed name that equals complaint_type but for case
    and outer white space, and held_out, a random share of the known rows that
    keeps rows of one complaint together."""
    names = complaint_types.groupBy(F.lower(text.strip_ws("type_name")).alias("_name")).agg(F.min("type_name").alias("known_type"))
    rows = complaints.withColumn("_name", F.lower(text.strip_ws("complaint_type"))).join(names, "_name", "left").drop("_name")
    return rows.withColumn("held_out", F.col("known_type").isNotNull() & (draws.unit(seed, "held_out_type", F.col("complaint_uuid")) < HELD_OUT_SHARE))


def learn(known: DataFrame) -> PipelineModel:
    """A model from complaint_text to known_type. Needs at least one row."""
    labels = StringIndexer(inputCol="known_type", outputCol="_label", stringOrderType="frequencyDesc").fit(known)
    words = [RegexTokenizer(inputCol="complaint_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+"),
             HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS)]
    bayes = NaiveBayes(featuresCol="_counts", labelCol="_label", predictionCol="_prediction", probabilityCol="", rawPredictionCol="")
    names = IndexToString(inputCol="_prediction", outputCol="predicted_type", labels=labels.labels)
    fitted = Pipeline(stages=[*words, bayes]).fit(labels.transform(known))
    return PipelineModel([*fitted.stages, names])
