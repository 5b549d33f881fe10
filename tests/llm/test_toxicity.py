import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comarca.llm import queries, toxicity
from comarca.llm.ordinal import SparseRows, fit_ordinal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows

# Synthetic insults, indexed by severity grade.
INSULTS_BY_GRADE = [[], ["blorp", "snarf"], ["grukk", "vexxil"], ["zzarg", "kraxx"]]


def generate_toxic_text(seed, grade):
    return " ".join(
        [
            generate_text(seed, 80),
            *(
                random.Random(seed).choices(INSULTS_BY_GRADE[grade], k=3)
                if grade
                else []
            ),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = [max(i % 6 - 2, 0) for i in range(600)]
    docs_df = documents(
        spark, [generate_toxic_text(i, grade) for i, grade in enumerate(grades)]
    )
    labels_df = make_df(
        spark,
        "doc_id long, level int",
        [*enumerate(grades), (None, 3), (0, None), (5, 1), (9_999, 2)],
    )
    return toxicity.fit_severity(toxicity.sample_examples(docs_df, labels_df, "level"))


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(
        [-1, 0.5, 2], features @ [1.5, -0.7] + rng.logistic(size=len(features))
    )
    fitted_model = fit_ordinal(
        SparseRows(*np.nonzero(features), features.ravel(), features.shape),
        grades,
        penalty=0.01,
    )
    assert [*fitted_model.weights, *fitted_model.thresholds] == pytest.approx(
        [1.5, -0.7, -1, 0.5, 2], abs=0.06
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    actual = collect_sorted_by_id(
        toxicity.score_severity(
            documents(
                spark, [generate_toxic_text(1_000 + i, i % 4) for i in range(40)]
            ),
            model,
        )
    )
    assert [(row.grade, row.toxic) for row in actual] == [
        (i % 4, i % 4 > 0) for i in range(40)
    ]
    assert [row.severity for row in actual] == pytest.approx(
        [i % 4 for i in range(40)], abs=0.5
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 60_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "fine"),
        (None, "fine"),
        (99, long_text + " zzarg" * 2_000),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"toxic": F.lit("mine"), "row": F.lit(1)}
    )
    assert collect_sorted_rows(
        toxicity.drop_toxic(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id IS DISTINCT FROM 99"))
    assert collect_sorted_rows(toxicity.score_severity(docs_df.limit(0), model)) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, ["zzarg"])
    examples = toxicity.sample_examples(
        docs_df, make_df(spark, "doc_id long, toxic int", labels), "toxic"
    )
    scored_df = toxicity.score_severity(
        docs_df, toxicity.fit_severity(examples, toxic_grades=2)
    )
    assert collect_sorted_rows(scored_df, "severity", "toxic") == [(0.0, False)]


def test_holdout_accuracy_on_generated_corpus(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    examples = toxicity.sample_examples(
        docs_df, labels_df.filter("doc_id % 4 > 0"), "toxic"
    )
    fitted_model = toxicity.fit_severity(examples, queries.TOXIC_GRADES)
    holdout_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS truth"),
        "doc_id",
    )
    flag_rate_by_label = dict(
        toxicity.score_severity(holdout_df, fitted_model)
        .groupBy("truth")
        .agg(F.expr("avg(int(toxic))"))
        .collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01
    assert len(fitted_model.regression.thresholds) == queries.TOXIC_GRADES
