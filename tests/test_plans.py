"""Physical plans of the core jobs: everything stays in the JVM, filters reach
the Parquet scan, and scoring needs no shuffle of token rows."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from topicbayes.functions.text import DEFAULT_CATEGORIES
from topicbayes.operators import model, scoring
from topicbayes.operators.labels import labelled_documents
from topicbayes.sources.tables import NewswireTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    return NewswireTables(spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def trained(tables):
    return model.train(tables.train_docs, tables.train_topics, tables.stoplist())


def test_training_plan_stays_in_the_jvm(tables):
    lab = labelled_documents(tables.train_docs, tables.train_topics)
    plan = plan_of(model.term_class_matrix(lab, tables.stoplist(), DEFAULT_CATEGORIES))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "partial_sum" in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "Window" not in plan


def test_scoring_plan_broadcasts_weights_and_shuffles_only_documents(trained, tables):
    plan = plan_of(scoring.predict(trained, tables.test_docs))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan
    # The only exchange is the one that spreads the single-row-group file by
    # doc_id; the per-document aggregation reuses that partitioning.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(doc_id" in plan


def test_range_filter_reaches_the_scan(tables):
    part = tables.test_docs.where((F.col("doc_id") >= 10) & (F.col("doc_id") < 20))
    plan = plan_of(part)
    assert "PushedFilters: [IsNotNull(doc_id), GreaterThanOrEqual(doc_id,10), " \
           "LessThan(doc_id,20)]" in plan


def test_label_counts_read_only_labels(spark, tables):
    from topicbayes.operators.labels import label_code_frequencies
    plan = plan_of(label_code_frequencies(tables.train_topics))
    assert "ReadSchema: struct<doc_id:bigint,raw_labels:string>" in plan


def test_spread_only_repartitions_narrow_inputs(spark):
    from topicbayes.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2).withColumnRenamed("id", "doc_id")
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1).withColumnRenamed("id", "doc_id")
    spread_plan = plan_of(spread(narrow))
    assert "Exchange hashpartitioning(doc_id" in spread_plan
