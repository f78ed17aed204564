"""Evaluate each model on held-out rows, then rerun it without their labels to check for label leakage."""

import pytest
from pyspark.sql import functions as F

from docketry.models import forecast, numbering, page_quality, supplier_names
from docketry.operators.renames import with_final_name
from docketry.plans import predictions
from docketry.plans.predictions import FORECAST_START_DATE, TRAIN_CUTOFF
from docketry.sources.tables import read_table
from tests.support import collect_multiset, connect_duckdb


def area_under_roc(scores, labels):
    positive_ranks = scores.rank()[labels.astype(bool)]
    n_positives = labels.sum()
    return (positive_ranks.sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


@pytest.fixture
def table(spark, data_root):
    return lambda name: read_table(spark, data_root / "sf0.1", name)


def get_training_renames(notes, renames):
    return renames.join(
        notes.where(F.col("entered_at") < TRAIN_CUTOFF), "note_id", "left_semi"
    )


def test_page_quality_auc_and_no_leakage(table):
    files = table("page_files")
    verdicts = table("page_verdicts")
    scores = page_quality.score_pages(files, verdicts, TRAIN_CUTOFF)
    held_out = (
        scores.where("split = 'test'")
        .join(verdicts, "storage_path")
        .select("pass_score", "passed")
        .toPandas()
    )
    assert area_under_roc(held_out.pass_score, held_out.passed) > 0.9

    masked_scores = page_quality.score_pages(
        files, verdicts.where(F.col("checked_at") < TRAIN_CUTOFF), TRAIN_CUTOFF
    )
    assert collect_multiset(masked_scores.drop("split")) == collect_multiset(
        scores.drop("split")
    )


def test_supplier_prediction_accuracy_and_no_leakage(table):
    notes = table("notes")
    predicted = numbering.predict_suppliers(notes, TRAIN_CUTOFF)
    is_correct = F.col("predicted_supplier") == F.col("supplier_name")
    assert (
        predicted.join(notes, "note_id").agg(F.avg(is_correct.cast("int"))).first()[0]
        > 0.5
    )

    masked_notes = notes.withColumn(
        "supplier_name",
        F.when(F.col("entered_at") < TRAIN_CUTOFF, F.col("supplier_name")),
    )
    assert collect_multiset(
        numbering.predict_suppliers(masked_notes.repartition(3), TRAIN_CUTOFF)
    ) == collect_multiset(predicted)


def test_correction_score_auc_and_no_leakage(table):
    notes, renames = table("notes"), table("renames")
    scores = supplier_names.score_notes_to_correct(notes, renames, TRAIN_CUTOFF)
    held_out = scores.toPandas()
    assert area_under_roc(held_out.score, held_out.was_corrected) > 0.85

    masked_scores = supplier_names.score_notes_to_correct(
        notes.repartition(3), get_training_renames(notes, renames), TRAIN_CUTOFF
    )
    assert collect_multiset(masked_scores, "note_id", "score") == collect_multiset(
        scores, "note_id", "score"
    )


def test_suggested_correction_accuracy_and_no_leakage(table):
    notes, renames = table("notes"), table("renames")
    suggestions = supplier_names.suggest_corrections(notes, renames, TRAIN_CUTOFF)
    grouped = suggestions.join(with_final_name(notes, renames), "note_id").groupBy(
        "was_corrected"
    )
    accuracy = dict(
        grouped.agg(F.avg(F.expr("int(suggested_name = final_name)"))).collect()
    )
    assert accuracy[True] > 0.8
    assert accuracy[False] > 0.9

    masked_suggestions = supplier_names.suggest_corrections(
        notes, get_training_renames(notes, renames), TRAIN_CUTOFF
    )
    assert collect_multiset(masked_suggestions) == collect_multiset(suggestions)


def test_daily_forecast_beats_mean_baseline_without_leakage(table, data_root):
    notes = table("notes")
    result = forecast.forecast_daily_notes(notes, FORECAST_START_DATE)
    daily_means = connect_duckdb(data_root / "sf0.1").sql(f"""
        SELECT supplier_name, count(*) / (DATE '{FORECAST_START_DATE}' - (SELECT CAST(min(entered_at) AS DATE) FROM notes))
        FROM notes WHERE entered_at < '{FORECAST_START_DATE}' AND supplier_name IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 10""")
    daily_means = dict(daily_means.fetchall())
    forecast_pdf = result.toPandas()
    assert forecast_pdf.groupby(
        "supplier_name"
    ).forecast_day.nunique().to_dict() == dict.fromkeys(daily_means, 28)
    assert (
        (forecast_pdf.expected_notes - forecast_pdf.actual_notes) ** 2
    ).sum() < 0.9 * (
        (forecast_pdf.supplier_name.map(daily_means) - forecast_pdf.actual_notes) ** 2
    ).sum()

    masked_result = forecast.forecast_daily_notes(
        notes.where(f"entered_at < '{FORECAST_START_DATE} 00:00:00Z'"),
        FORECAST_START_DATE,
    )
    assert collect_multiset(masked_result.drop("actual_notes")) == collect_multiset(
        result.drop("actual_notes")
    )


@pytest.mark.parametrize(
    ("plan", "sound"),
    [
        (predictions.learn_page_check, "pass_score BETWEEN 0 AND 1"),
        (
            predictions.predict_supplier_from_number,
            "confidence BETWEEN 0 AND 1 AND predicted_supplier IS NOT NULL",
        ),
        (predictions.predict_notes_to_correct, "score BETWEEN 0 AND 1"),
        (predictions.suggest_supplier_corrections, "suggested_name IS NOT NULL"),
        (predictions.forecast_daily_notes, "expected_notes BETWEEN 0 AND 1000"),
    ],
)
def test_predictions_are_valid_for_edge_case_rows(spark, awkward_dir, plan, sound):
    assert set(collect_multiset(plan(spark, awkward_dir), F.expr(sound))) == {(True,)}
