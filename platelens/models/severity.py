"""Classify the severity of an infraction from its description."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.dates import timestamp_literal
from platelens.functions.text import is_blank, strip
from platelens.models.words import word_bigrams, words
from platelens.plans.joins import lookup_join
from platelens.plans.staging import materialize

SEVERITIES = ["minor", "significant", "crucial"]

_NUM_HASH_FEATURES = 1 << 14


def predict_severity(conformed: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labelled infractions delivered before ``train_before`` and predict the rest.

    Inspectors reuse their wording, so the model trains on distinct texts weighted by row count
    and scores each distinct text once. Feature hashing bounds the model's size.
    """
    severity = F.lower(strip("severity"))
    findings = conformed.filter(~is_blank("violation")).withColumn(
        "label", F.when(severity.isin(SEVERITIES), severity)
    )
    is_training = F.col("label").isNotNull() & (
        F.col("delivered_at") < timestamp_literal(train_before)
    )
    label_index = F.when(
        is_training, F.array_position(F.lit(SEVERITIES), F.col("label")) - 1
    ).alias("rank")
    texts = materialize(
        _with_term_features(findings.groupBy("violation", label_index).count()).drop(
            "terms"
        )
    )
    inference_rows = findings.filter(~is_training)

    min_index, max_index = texts.agg(F.min("rank"), F.max("rank")).first()
    if min_index == max_index:
        return inference_rows.select(
            "src_seq", "label", F.lit(SEVERITIES[min_index or 0]).alias("predicted")
        )
    estimator = LogisticRegression(
        labelCol="rank", weightCol="count", regParam=0.01, maxIter=15
    )
    model = estimator.fit(texts.filter(F.isnotnull("rank")))
    predicted = F.get(F.lit(SEVERITIES), F.col("prediction").cast("int")).alias(
        "predicted"
    )
    predictions = model.transform(texts.filter(F.isnull("rank"))).select(
        "violation", predicted
    )
    scored = lookup_join(
        inference_rows, predictions, ["violation"], spread_by="src_seq"
    )
    return scored.select("src_seq", "label", "predicted")


def _with_term_features(findings: DataFrame) -> DataFrame:
    terms = findings.withColumn(
        "terms", F.concat(words("violation"), word_bigrams("violation"))
    )
    hasher = HashingTF(numFeatures=_NUM_HASH_FEATURES, binary=True, inputCol="terms")
    return hasher.setOutputCol("features").transform(terms)
