"""Product-family prediction for articles from their descriptions.

Articles whose family code exists in the family master are the training
set; articles with a missing, blank or unknown family get a predicted family.
The model is a Spark ML pipeline (word tokens, hashed term frequencies, IDF,
multinomial naive Bayes), trained and applied on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.text import is_blank, squash_whitespace, trim_unicode
from ledgerstar.sources.tables import read_table

FEATURES = 1 << 16


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.lower(trim_unicode(squash_whitespace(F.coalesce("ar_design", F.lit(""))))))


def labelled_articles(articles: DataFrame, families: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(articles with a known family, articles whose family is missing or unknown)."""
    codes = families.select(F.col("fa_codefamille").alias("_code"))
    marked = articles.join(codes, articles["fa_codefamille"] == codes["_code"], "left")
    known = marked.where(F.col("_code").isNotNull()).drop("_code")
    unknown = marked.where(F.col("_code").isNull() | is_blank("fa_codefamille")).drop("_code")
    return _text(known), _text(unknown)


def family_model(training: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="fa_codefamille", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=FEATURES),
        IDF(inputCol="_tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(training)
    labels = model.stages[0].labels
    # Scoring needs no label: keep the feature and classifier stages only.
    return PipelineModel(stages=[*model.stages[1:], IndexToString(inputCol="prediction", outputCol="predicted_family",
                                                                  labels=labels)])


def predict_families(model: PipelineModel, articles: DataFrame) -> DataFrame:
    scored = model.transform(articles)
    return scored.select(
        "ar_ref", "ar_design", F.col("fa_codefamille").alias("current_family"), "predicted_family",
        F.array_max(vector_to_array("probability")).cast("double").alias("confidence"), "row_pos")


def article_family_prediction(articles: DataFrame, families: DataFrame) -> DataFrame:
    """Predicted family for every article row whose family is missing or unknown."""
    known, unknown = labelled_articles(articles, families)
    return predict_families(family_model(known), unknown)


def held_out_accuracy(articles: DataFrame, families: DataFrame, test_share: int = 5) -> tuple[float, float]:
    """Accuracy on held-out known articles (1 in ``test_share`` by a hash of the code), and the
    accuracy of always answering the most frequent training family, for comparison."""
    known, _ = labelled_articles(articles, families)
    bucket = F.pmod(F.xxhash64("ar_ref"), F.lit(test_share))
    train, test = known.where(bucket != 0), known.where(bucket == 0)
    scored = predict_families(family_model(train), test)
    row = scored.agg(F.avg((F.col("predicted_family") == F.col("current_family")).cast("double")).alias("a")).first()
    top = train.groupBy("fa_codefamille").count().orderBy(F.desc("count"), "fa_codefamille").first()
    base = test.agg(F.avg((F.col("fa_codefamille") == F.lit(top["fa_codefamille"])).cast("double")).alias("b")).first()
    return float(row["a"] or 0.0), float(base["b"] or 0.0)


def article_family_prediction_job(spark: SparkSession, source: str) -> DataFrame:
    return article_family_prediction(read_table(spark, source, "articles"), read_table(spark, source, "families"))
