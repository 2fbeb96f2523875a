"""Topic clustering of free-text infractions, for feeds without infraction codes."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.text import is_blank
from platelens.models.words import words
from platelens.operators.visits import VISIT_KEY, select_visit_rows
from platelens.plans.joins import lookup_join
from platelens.plans.ranking import top_per_key
from platelens.plans.staging import materialize, materialize_and_measure, spread

NUM_TOPICS = 16
NO_TOPIC = 0

# Feature hashing maps every word to one of these dimensions, so there is no vocabulary cutoff.
_NUM_FEATURES = 1 << 15
_WORDS_IN_LABEL = 5


def violation_topics(
    inspections: DataFrame, num_topics: int = NUM_TOPICS, seed: int = 1
) -> DataFrame:
    """Return each premise's count and share of findings per topic, with the topic's top words.

    A finding is a distinct text within a visit, so duplicate and redelivered rows count once.
    """
    violations = select_visit_rows(inspections).filter(~is_blank("violation"))
    findings = materialize(violations.select(*VISIT_KEY, "violation").distinct())
    text_topics = assign_text_topics(
        findings.groupBy("violation").count(), num_topics, seed
    )
    topic_counts = (
        lookup_join(findings, text_topics, ["violation"], spread_by="visit_date")
        .groupBy("premise_id", "topic_no", "topic_words")
        .agg(F.count("*").alias("findings"))
    )
    total_findings = F.sum("findings").over(Window.partitionBy("premise_id"))
    return topic_counts.withColumn("share", F.col("findings") / total_findings)


def assign_text_topics(
    texts: DataFrame, num_topics: int = NUM_TOPICS, seed: int = 1
) -> DataFrame:
    """Assign a topic to each distinct ``violation``, weighted by its occurrence ``count``.

    An infraction is a line or two on a single subject, too short for a mixture model such as LDA,
    so the texts are clustered with k-means on L2-normalized TF-IDF vectors. Topics are numbered
    from 1 in label order, and a text with no words gets ``NO_TOPIC``.
    """
    # Sort so that the seeded k-means receives the texts in a deterministic order.
    texts = spread(materialize_and_measure(texts), "violation").sortWithinPartitions(
        "violation"
    )
    texts = materialize(texts.withColumn("words", F.array_distinct(words("violation"))))
    has_words = F.array_size("words") > 0
    texts_without_words = texts.filter(~has_words).select(
        "violation", F.lit(NO_TOPIC).alias("topic_no"), F.lit("").alias("topic_words")
    )
    texts_with_words = texts.filter(has_words)
    if texts_with_words.isEmpty():
        return texts_without_words

    stages = [
        HashingTF(
            inputCol="words", outputCol="has", binary=True, numFeatures=_NUM_FEATURES
        ),
        IDF(inputCol="has", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        # The block solver fails if there are fewer distinct vectors than centroids.
        KMeans(k=num_topics, weightCol="count", maxIter=10, seed=seed, solver="row"),
    ]
    clustered = (
        Pipeline(stages=stages).fit(texts_with_words).transform(texts_with_words)
    )
    labels = _build_topic_labels(clustered)
    label = F.get(
        F.lit([labels.get(cluster, "") for cluster in range(num_topics)]), "prediction"
    )
    topic_no = F.array_position(F.lit(sorted(set(labels.values()))), label).cast("int")
    return texts_without_words.union(clustered.select("violation", topic_no, label))


def _build_topic_labels(clustered: DataFrame) -> dict[int, str]:
    """Label each cluster with the words that are both frequent in it and specific to it.

    Numbers and stop words rank last.
    """
    word, frequency = F.col("word"), F.col("uses")
    word_weights = (
        clustered.select("prediction", "count", F.explode("words").alias("word"))
        .groupBy("prediction", "word")
        .agg(F.sum("count").alias("uses"))
        .withColumn(
            "weight",
            frequency / F.sum(frequency).over(Window.partitionBy("word")) * frequency,
        )
    )
    is_stop_word = word.isin(
        StopWordsRemover.loadDefaultStopWords("english")
    ) | word.rlike(r"^\d+$")
    order = [is_stop_word, F.desc("weight"), word]
    top_words = top_per_key(
        word_weights, ["prediction"], order, _WORDS_IN_LABEL, "place"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return dict(
        top_words.groupBy("prediction").agg(F.array_join(sorted_words, " ")).collect()
    )
