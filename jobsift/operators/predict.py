"""Job type of every bulletin: from its label where it has one, else learned from those that have.

The strict label is ``JOB TYPE FULL-TIME``; labels in other spellings (``Full-time``,
``FULL TIME``) are read next. Only the rest is predicted, by a Spark ML pipeline (hashed
term frequencies, IDF, logistic regression) fitted on all labelled bulletins.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import first_capture, flatten

LOOSE_LABEL = r"(?i)\bJOB TYPE:? +(FULL|PART)[- ]?TIME\b"


def labelled_text(postings: DataFrame) -> DataFrame:
    """``path``, ``job_type``, its ``source`` (rule, label or NULL) and ``text`` without any label."""
    flat = flatten(F.col("value"))
    loose = F.concat(F.initcap(first_capture(flat, LOOSE_LABEL)), F.lit("-time"))
    return postings.select(
        "path",
        F.coalesce("job_type", loose).alias("job_type"),
        F.when(F.col("job_type").isNotNull(), "rule").when(loose.isNotNull(), "label").alias("source"),
        # The model must learn from the rest of the text.
        F.coalesce(F.regexp_replace(flat, LOOSE_LABEL, " "), F.lit("")).alias("text"),
    )


def fit_job_type_model(labelled: DataFrame, features: int = 1 << 18) -> PipelineModel:
    """Fit the classifier on rows with a ``job_type`` and a ``text``.

    Regularisation is strong: where texts say nothing about the job type, predictions fall
    back to the shares of the labelled bulletins, and their confidence says so.
    """
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="job_type", outputCol="label", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^A-Za-z]+", minTokenLength=3),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(maxIter=50, regParam=0.3, elasticNetParam=0.0),
        ]
    )
    return pipeline.fit(labelled)


def score_job_types(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """``path``, ``job_type`` and ``confidence`` (the model's probability of it) for rows with a ``text``."""
    labels = model.stages[0].labels
    scored = PipelineModel(model.stages[1:]).transform(texts.select("path", "text"))
    return scored.select(
        "path",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias("job_type"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def predict_job_type(postings: DataFrame, features: int = 1 << 18) -> DataFrame:
    """Every current bulletin with its job type: path, job_type, source, confidence.

    ``source`` is 'rule' or 'label' for a label in the text (confidence 1), 'model' for a
    prediction, and 'none' (job_type NULL) if no bulletin has a label to learn from.
    """
    data = labelled_text(postings).checkpoint()  # texts are extracted once for fitting and scoring
    known = data.where("job_type is not null")
    rest = data.where("job_type is null")
    told = known.select("path", "job_type", "source", F.lit(1.0).alias("confidence"))
    if known.isEmpty():
        return rest.select("path", "job_type", F.lit("none").alias("source"), F.lit(0.0).alias("confidence"))
    scored = score_job_types(fit_job_type_model(known, features), rest)
    return told.unionByName(scored.withColumn("source", F.lit("model")))
