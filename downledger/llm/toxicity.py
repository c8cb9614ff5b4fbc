"""Toxicity by a classifier chain.

Categories are predicted one after another: each category's linear model sees
the text's features and the probabilities of the categories before it.  For
training, those probabilities are predicted out of fold, by models that have not
seen the document, so later models learn from predictions as good as those they
will get.

A text's features are the beginnings of its words (of four and of six letters),
which also catch inflected and compound words.  Each category contributes the
beginnings whose document frequency differs most between its two classes.
Features, models and scoring are Spark ML's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downledger.llm.texts import spooled

#: Labelled documents the chain is fitted on, taken in hash order of their ids.
TRAINING_DOCS = 12_000
FEATURES_PER_CATEGORY = 1500
FOLDS = 3
#: Probability from which a document counts as toxic.
THRESHOLD = 0.5
#: Order of the chain: the condition on a row of labels that makes a document one of the category.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


def word_beginnings(text: Column) -> Column:
    """Distinct beginnings of four and six letters of the lower-cased words; none for a null text."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    starts = [F.transform(words, lambda w, n=n: F.substring(w, 1, n)) for n in (4, 6)]
    return F.array_distinct(F.array_remove(F.concat(*starts), ""))


class ToxicityChain:
    """A chain of linear models over word beginnings, one per category in order."""

    def __init__(self, vocabulary: list[str]):
        self.vocabulary = vocabulary or [""]  # no word beginning is empty
        self.models: dict[str, LogisticRegressionModel | float] = {}

    def features(self, docs: DataFrame) -> DataFrame:
        """``docs`` plus ``_x``: which beginnings of the vocabulary each text has."""
        counter = CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol="_words", outputCol="_x").setBinary(True)
        return counter.transform(docs.withColumn("_words", word_beginnings(F.col("text")))).drop("_words")

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` plus ``_p_<category>``, the probability of each category."""
        rows = self.features(docs)
        for category, model in self.models.items():
            rows = _append(_predict(rows, model, f"_p_{category}"), f"_p_{category}")
        return rows.drop("_x")


def _fit(rows: DataFrame, label: str) -> LogisticRegressionModel | float:
    """A linear model of ``label`` from ``_x``, or the only class that ``rows`` has (0 if there are none)."""
    classes = [row[0] for row in rows.select(label).distinct().collect()]
    if len(classes) < 2:
        return float(classes[0]) if classes else 0.0
    columns = {"featuresCol": "_x", "labelCol": label, "probabilityCol": "_p", "rawPredictionCol": "_r", "predictionCol": "_c"}
    return LogisticRegression(regParam=1e-3, maxIter=15, **columns).fit(rows)


def _predict(rows: DataFrame, model: LogisticRegressionModel | float, output: str) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(output, F.lit(model))
    return model.transform(rows).withColumn(output, vector_to_array("_p")[1]).drop("_p", "_r", "_c")


def _append(rows: DataFrame, earlier: str) -> DataFrame:
    """Append an earlier category's probability to the features."""
    joined = VectorAssembler(inputCols=["_x", earlier], outputCol="_wider").transform(rows)
    return joined.drop("_x").withColumnRenamed("_wider", "_x")


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES, max_docs: int = TRAINING_DOCS) -> ToxicityChain:
    """Fit the chain on at most ``max_docs`` labelled documents.

    Labels that are null count as not of the category.  A category of which the
    sample has only one class is predicted as that class; without labels every
    probability is 0.
    """
    picked = labels.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    flags = [F.coalesce(F.expr(condition), F.lit(False)).cast("double").alias(f"_is_{name}") for name, condition in categories.items()]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", *flags)), "doc_id")
    rows = spooled(sample.withColumn("words", word_beginnings(F.col("text"))).withColumn("_fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))))
    size = max(1, rows.count())
    vocabulary: dict[str, None] = {}
    for name in categories:
        inside = max(1.0, rows.agg(F.sum(f"_is_{name}")).first()[0] or 0.0)
        by_word = rows.select(f"_is_{name}", F.explode("words").alias("word")).groupBy("word").agg(F.sum(f"_is_{name}").alias("inside"), F.count("*").alias("n"))
        # difference of the two document frequencies over its standard error
        contrast = (F.col("inside") / inside - F.col("n") / size) / F.sqrt(F.col("n") / size)
        top = by_word.where("n >= 3").orderBy(F.abs(contrast).desc(), "word").limit(FEATURES_PER_CATEGORY)
        vocabulary.update(dict.fromkeys(row.word for row in top.collect()))
    chain = ToxicityChain(list(vocabulary))
    rows = spooled(chain.features(rows.drop("words")))
    for name in categories:
        label, output = f"_is_{name}", f"_p_{name}"
        chain.models[name] = _fit(rows, label)
        if name != list(categories)[-1]:
            unseen = [_predict(rows.where(F.col("_fold") == k), _fit(rows.where(F.col("_fold") != k), label), output) for k in range(FOLDS)]
            rows = spooled(_append(reduce(DataFrame.union, unseen), output))
    return chain


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that the chain does not find toxic, with all their columns; null texts stay."""
    scored = fit_chain(docs, labels).score(docs)
    return scored.where((F.col("_p_toxic") < threshold) | F.col("text").isNull()).select(docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each category, and whether it is toxic, for every document; a null text is not toxic."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = fit_chain(docs, labels).score(docs.select("doc_id", "text"))
    toxic = F.col("text").isNotNull() & (F.col("_p_toxic") >= THRESHOLD)
    return scored.select("doc_id", *[F.col(f"_p_{name}").alias(name) for name in CATEGORIES], toxic.alias("is_toxic"))
