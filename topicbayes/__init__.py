"""topicbayes: multinomial Naive Bayes topic classification on Spark DataFrames.

The public entry points are re-exported here; see the README for a tour.
"""

from topicbayes.functions.text import DEFAULT_CATEGORIES
from topicbayes.operators.evaluation import accuracy, grade_predictions
from topicbayes.operators.model import NaiveBayesModel, train
from topicbayes.operators.scoring import predict
from topicbayes.operators.tokens import StopList
from topicbayes.plans.jobs import classify_files

__all__ = ["DEFAULT_CATEGORIES", "NaiveBayesModel", "StopList", "accuracy",
           "classify_files", "grade_predictions", "predict", "train"]
