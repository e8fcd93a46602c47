"""Topic and sentiment models stored as tables, loaded and checked before use.

Small aggregate queries check the tables. Only the labels come to the driver, since every plan that scores has an
expression for each; terms and weights stay in tables, whatever their size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellpulse.session import stored

TOPIC_LABELS_SCHEMA = T.StructType([
    T.StructField("label_id", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("bias", T.DoubleType()),
])
TOPIC_FEATURES_SCHEMA = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("term", T.StringType()),
])
TOPIC_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("label_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])
SENTIMENT_EXTRACTOR_SCHEMA = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("idf", T.ArrayType(T.DoubleType())),
    T.StructField("n_docs", T.LongType()),
])
SENTIMENT_CLASSIFIER_SCHEMA = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

class ModelError(ValueError):
    """A model table is missing, unreadable or inconsistent."""


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        raise ModelError(f"cannot read model table {path}: {exc}") from exc


@dataclass
class TopicModel:
    """Labels (label_id, label, bias) and the scoring table (term, label_id, label, weight, bias)."""

    labels: DataFrame
    terms: DataFrame
    label_rows: list  # [(label_id, label, bias)] sorted by label_id
    n_terms: int


@dataclass
class SentimentModel:
    """Terms aligned by position: (term, position, idf, weight)."""

    terms: DataFrame
    n_docs: int
    n_terms: int


def combine_topic_model(labels: DataFrame, features: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per weight whose feature has a term: term, label_id, label, weight, bias."""
    return (weights.join(features, "feature_id")
            .join(labels, "label_id")
            .select("term", "label_id", "label", "weight", "bias"))


def load_topic_model(spark: SparkSession, labels_path: str, features_path: str,
                     weights_path: str) -> TopicModel:
    """Read and validate the three topic tables; fail before any scoring if broken.

    Fails when a table is missing or unreadable, when a label id repeats or has null fields, when a feature or weight has
    null fields, when a weight names a label absent from the labels, or when a term maps to two feature ids.
    """
    labels = _read(spark, labels_path, TOPIC_LABELS_SCHEMA)
    features = _read(spark, features_path, TOPIC_FEATURES_SCHEMA)
    weights = _read(spark, weights_path, TOPIC_WEIGHTS_SCHEMA).dropDuplicates(["feature_id", "label_id"])
    label_rows = sorted(map(tuple, labels.collect()), key=lambda r: (r[0] is None, r[0]))
    if not label_rows:
        raise ModelError("topic model has no labels")
    if any(None in row for row in label_rows):
        raise ModelError("topic labels have null fields")
    if len({label_id for label_id, _, _ in label_rows}) != len(label_rows):
        raise ModelError("topic label ids repeat")
    ids = features.groupBy("term").agg(F.min("feature_id").alias("low"), F.max("feature_id").alias("high"), F.count("feature_id").alias("k"),
                                       F.count("*").alias("n"))
    nulls, term = ids.agg(F.count(F.when(F.col("term").isNull() | (F.col("k") < F.col("n")), 1)),
                          F.min(F.when(F.col("low") < F.col("high"), F.col("term")))).first()
    if nulls:
        raise ModelError("topic features have null fields")
    if term is not None:
        raise ModelError(f"term {term!r} maps to two feature ids")
    known = [label_id for label_id, _, _ in label_rows]
    nulls, label = weights.agg(F.count(F.when(F.greatest(*[F.col(c).isNull() for c in weights.columns]), 1)),
                               F.min(F.when(~F.col("label_id").isin(known), F.col("label_id")))).first()
    if nulls:
        raise ModelError("topic weights have null fields")
    if label is not None:
        raise ModelError(f"a weight names label {label}, which the labels lack")
    terms = stored(combine_topic_model(labels, features.distinct(), weights), "topic-model")
    return TopicModel(labels=labels, terms=terms, label_rows=label_rows, n_terms=terms.count())


def align_sentiment_model(extractor: DataFrame, classifier: DataFrame, model_id: int = 1) -> DataFrame:
    """Terms, idf and weights of one model aligned by position: term, position, idf, weight."""
    ext = extractor.filter(F.col("model_id") == model_id)
    cls = classifier.filter(F.col("model_id") == model_id)
    both = ext.join(cls, "model_id")
    return both.select(
        F.posexplode(F.arrays_zip("terms", "idf", "weights")).alias("position", "z")
    ).select(F.col("z.terms").alias("term"), F.col("position").cast("int").alias("position"),
             F.col("z.idf").alias("idf"), F.col("z.weights").alias("weight"))


def load_sentiment_model(spark: SparkSession, extractor_path: str, classifier_path: str,
                         model_id: int = 1) -> SentimentModel:
    """Read, check and align the TF-IDF statistics and classifier weights.

    Fails when either table is missing or unreadable, lacks the model (or
    holds it twice), or when terms, idf and weights differ in length.
    """
    extractor = _read(spark, extractor_path, SENTIMENT_EXTRACTOR_SCHEMA).filter(F.col("model_id") == model_id)
    classifier = _read(spark, classifier_path, SENTIMENT_CLASSIFIER_SCHEMA).filter(F.col("model_id") == model_id)
    statistics = extractor.select(F.size("terms"), F.size("idf"), "n_docs").take(2)
    weights = classifier.select(F.size("weights")).take(2)
    if len(statistics) != 1:
        raise ModelError(f"sentiment extractor lacks model {model_id} or has it twice")
    if len(weights) != 1:
        raise ModelError(f"sentiment classifier lacks model {model_id} or has it twice")
    n_terms, n_idf, n_docs = statistics[0]
    if n_terms < 0 or not n_terms == n_idf == weights[0][0]:  # the size of a null array is -1
        raise ModelError("sentiment model arrays differ in length or are missing")
    terms = stored(align_sentiment_model(extractor, classifier, model_id), "sentiment-model")
    return SentimentModel(terms=terms, n_docs=n_docs, n_terms=n_terms)


# Oracle SQL (DuckDB): the same results stated independently, used by the tests.
LOAD_TOPIC_MODEL_SQL = """SELECT f.term, w.label_id, l.label, w.weight, l.bias
FROM (SELECT DISTINCT * FROM topic_weights) w JOIN topic_features f USING (feature_id) JOIN topic_labels l USING (label_id)"""

LOAD_SENTIMENT_MODEL_SQL = """SELECT term, (position - 1)::INTEGER AS position, idf, weight FROM (
  SELECT unnest(e.terms) AS term, unnest(e.idf) AS idf, unnest(c.weights) AS weight,
         unnest(range(1, len(e.terms) + 1)) AS position
  FROM sentiment_extractor e JOIN sentiment_classifier c USING (model_id) WHERE model_id = 1)"""
