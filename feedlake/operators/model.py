"""A sentiment label model over article text, trained and applied with Spark ML.

Input is title and summary only, lower-cased and trimmed; no score, ticker, source or date reaches the
features. TF-IDF over words and word pairs feeds a multinomial naive Bayes classifier, which trains in
a single aggregation pass and keeps one small matrix per class; everything runs as distributed Spark
ML stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def article_text(df: DataFrame) -> DataFrame:
    """Adds ``text``: trimmed, lower-cased title and summary joined by a space."""

    def norm(c: str):
        return F.lower(F.trim(F.coalesce(F.col(c), F.lit(""))))

    return df.withColumn("text", F.concat_ws(" ", norm("title"), norm("summary")))


def text_pipeline(num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    """Tokenise, add word pairs, hash to TF-IDF and fit a multinomial naive Bayes model on ``label``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing),
        ]
    )


def train_label_model(articles: DataFrame, cutoff: dt.date, model_path: str | None = None) -> PipelineModel:
    """Fit on articles published before ``cutoff`` with their label; save to ``model_path`` when given.

    The saved model has two stages: the label index (its labels map predictions back to text) and the
    text model.
    """
    train = article_text(articles.where(F.col("published") < F.lit(cutoff)))
    indexer = StringIndexer(inputCol="overall_label", outputCol="label", handleInvalid="skip").fit(train)
    text_model = text_pipeline().fit(indexer.transform(train))
    model = PipelineModel(stages=[indexer, text_model])
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predict_labels(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """``(id, predicted_label)`` for each article, mapping the class index back to its label."""
    indexer, text_model = model.stages
    scored = text_model.transform(article_text(articles))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return to_label.transform(scored).select("id", "predicted_label")
