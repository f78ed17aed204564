"""Model training and inference using a time-based split of the input tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from docketry.models import forecast, numbering, page_quality, supplier_names
from docketry.sources.tables import read_table, read_tables

TRAIN_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)
FORECAST_START_DATE = date(2025, 12, 1)


def learn_page_check(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Train on labeled photos and predict the probability that each stored photo is a usable page."""
    files, labels = read_tables(spark, data_dir, "page_files", "page_verdicts")
    return page_quality.score_pages(files, labels, train_before)


def predict_supplier_from_number(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Predict the supplier to pre-fill for each recent note, using only its note number."""
    return numbering.predict_suppliers(
        read_table(spark, data_dir, "notes"), train_before
    )


def predict_notes_to_correct(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Score recent notes for review by the probability that the supplier name needs correction."""
    notes, renames = read_tables(spark, data_dir, "notes", "renames")
    return supplier_names.score_notes_to_correct(notes, renames, train_before)


def suggest_supplier_corrections(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Suggest the most likely supplier for the name entered on each recent note."""
    notes, renames = read_tables(spark, data_dir, "notes", "renames")
    return supplier_names.suggest_corrections(notes, renames, train_before)


def forecast_daily_notes(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Return four weeks of forecast and actual daily note counts for each regular supplier."""
    return forecast.forecast_daily_notes(
        read_table(spark, data_dir, "notes"), first_day
    )
