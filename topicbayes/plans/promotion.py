"""Retraining a model and putting it into service only if it is no worse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from topicbayes.operators.evaluation import accuracy
from topicbayes.operators.model import NaiveBayesModel
from topicbayes.operators.scoring import predict
from topicbayes.sources.model_store import model_in_service, put_in_service, save_model


def promote_if_no_worse(candidate: NaiveBayesModel, current: NaiveBayesModel, folder: str,
                        docs: DataFrame, gold: DataFrame) -> DataFrame:
    """Save ``candidate`` beside the model ``current`` that is in service in
    ``folder``, grade both on ``docs`` and ``gold``, and switch to the candidate if
    its accuracy is at least the same. If nothing can be graded, the current one stays.
    Every candidate is saved under a name of its own, so no saved model is changed.

    Returns ``model, n_train, correct, total, accuracy, in_service`` for both."""
    spark = docs.sparkSession
    name = f"candidate-{uuid.uuid4().hex}"
    save_model(candidate, f"{folder}/{name}")
    models = {"current": current, "candidate": candidate}
    grades = {role: accuracy(predict(m, docs), gold).first() for role, m in models.items()}
    if grades["candidate"].total and grades["candidate"].correct >= grades["current"].correct:
        put_in_service(spark, folder, name)
    used = "candidate" if model_in_service(spark, folder) == name else "current"
    return spark.createDataFrame(
        [(role, m.total_docs, grades[role].correct, grades[role].total, grades[role].accuracy, role == used)
         for role, m in models.items()],
        "model string, n_train bigint, correct bigint, total bigint, accuracy double, in_service boolean")
