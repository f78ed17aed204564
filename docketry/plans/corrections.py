"""Supplier name corrections and analysis of the correction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.times import utc_date, utc_midnight
from docketry.jobs import corrections
from docketry.operators import renames, suppliers
from docketry.plans.common import (
    CORRECTED_NOTES_SQL,
    VALID_REQUESTS_SQL,
    create_scratch_store,
    stripped_sql,
    utc_sql,
)
from docketry.sources.scratch import new_scratch_folder
from docketry.sources.store import Store
from docketry.sources.tables import read_table, read_tables


def effective_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net supplier name changes from the rename requests, excluding no-ops."""
    return renames.get_effective_renames(
        *read_tables(spark, data_dir, "notes", "renames")
    )


EFFECTIVE_RENAMES_SQL = f"""
SELECT note_id, last_seq AS seq, stored_name AS old_name, supplier_name AS new_name
FROM {CORRECTED_NOTES_SQL} WHERE supplier_name IS DISTINCT FROM stored_name
"""


def rename_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all rename requests to a store and return its notes with a `changed` flag."""
    store = create_scratch_store(spark, data_dir, "notes")
    original_names = store.notes().select(
        "note_id", F.col("supplier_name").alias("old_name")
    )
    corrections.rename_suppliers(read_table(spark, data_dir, "renames"), store)
    is_changed = ~F.col("supplier_name").eqNullSafe(F.col("old_name"))
    updated_notes = (
        store.notes().join(original_names, "note_id").withColumn("changed", is_changed)
    )
    return updated_notes.select(
        "note_id",
        "note_number",
        "supplier_name",
        "received_on",
        "entered_at",
        "changed",
    )


RENAME_SUPPLIERS_SQL = f"""
SELECT * EXCLUDE (stored_name, last_seq), supplier_name IS DISTINCT FROM stored_name AS changed
FROM {CORRECTED_NOTES_SQL}
"""


def rename_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rename requests into a store in quarterly batches and return the changes per batch.

    To exercise recovery and idempotency, the middle batch is staged without being published,
    rerun with a new `Store` instance, and then replayed. The result is unaffected.
    """
    store = create_scratch_store(spark, data_dir, "notes")
    quarter = F.trunc(utc_date("requested_at"), "quarter").cast("string")
    requests = read_table(spark, data_dir, "renames")
    quarters = requests.agg(F.sort_array(F.collect_set(quarter))).first()[0]
    for quarter_start in quarters:
        start, end = (
            utc_midnight(F.add_months(F.lit(quarter_start), months))
            for months in (0, 3)
        )
        batch = requests.filter(
            (F.col("requested_at") >= start) & (F.col("requested_at") < end)
        )
        if quarter_start == quarters[len(quarters) // 2]:
            corrections.stage_renames(batch, store, quarter_start)
            store = Store(spark, store.root)
            corrections.merge_renames(batch, store, quarter_start)
        corrections.merge_renames(batch, store, quarter_start)
    changes = corrections.read_name_changes(store)
    return changes.select(
        F.col("batch").cast("date").alias("quarter_start"),
        "note_id",
        "old_name",
        "new_name",
    )


RENAME_IN_BATCHES_SQL = f"""
WITH batches AS (
    SELECT CAST(date_trunc('quarter', {utc_sql("requested_at")}) AS DATE) AS quarter_start, *
    FROM {VALID_REQUESTS_SQL}),
states AS (
    SELECT DISTINCT quarter_start, note_id, supplier_name,
           arg_max(new_name, seq) OVER (PARTITION BY note_id ORDER BY quarter_start) AS new_name
    FROM batches JOIN notes USING (note_id))
SELECT quarter_start, note_id,
       coalesce(lag(new_name) OVER (PARTITION BY note_id ORDER BY quarter_start), supplier_name) AS old_name, new_name
FROM states QUALIFY old_name IS DISTINCT FROM new_name
"""


def rename_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the outcome of each rename request."""
    return renames.get_rename_outcomes(
        *read_tables(spark, data_dir, "notes", "renames")
    ).drop("requested_at")


RENAME_OUTCOMES_SQL = f"""
SELECT seq, note_id, name_before, new_name,
       CASE WHEN NOT known THEN 'unknown_note' WHEN new_name = '' THEN 'blank'
            WHEN new_name = name_before THEN 'unchanged' ELSE 'applied' END AS outcome
FROM (SELECT r.*, n.note_id IS NOT NULL AS known,
             CASE WHEN known THEN coalesce(
                 lag(nullif(new_name, '') IGNORE NULLS) OVER (PARTITION BY r.note_id ORDER BY seq), supplier_name)
             END AS name_before
      FROM (SELECT DISTINCT seq, note_id, {stripped_sql("new_name")} AS new_name FROM renames) r
      LEFT JOIN notes n ON n.note_id = r.note_id)
"""


def supplier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each note's supplier name history (SCD Type 2) to Parquet and read it back."""
    history = renames.build_supplier_name_history(
        *read_tables(spark, data_dir, "notes", "renames")
    )
    output_dir = new_scratch_folder(spark, "history")
    history.write.parquet(output_dir)
    return spark.read.schema(history.schema).parquet(output_dir)


SUPPLIER_NAME_HISTORY_SQL = f"""
WITH versions AS (
    SELECT note_id, NULL AS seq, supplier_name, entered_at AS valid_from FROM notes
    UNION ALL
    SELECT o.note_id, seq, o.new_name, requested_at
    FROM ({RENAME_OUTCOMES_SQL}) o JOIN {VALID_REQUESTS_SQL} USING (seq) WHERE outcome = 'applied')
SELECT note_id, CAST(row_number() OVER note - 1 AS INTEGER) AS version, supplier_name, valid_from,
       lead(valid_from) OVER note AS valid_to, lead(seq) OVER note IS NULL AS is_current
FROM versions WINDOW note AS (PARTITION BY note_id ORDER BY seq NULLS FIRST)
"""


def resolve_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alias table from past corrections, mapping each superseded spelling to its final name."""
    return renames.build_correction_aliases(
        *read_tables(spark, data_dir, "notes", "renames")
    )


RESOLVE_CORRECTION_CHAINS_SQL = f"""
WITH RECURSIVE replacements AS (
    SELECT name_before AS name, new_name, count(*) AS n FROM ({RENAME_OUTCOMES_SQL})
    WHERE outcome = 'applied' AND name_before IS NOT NULL GROUP BY ALL),
abandoned AS MATERIALIZED (
    FROM (SELECT name, CAST(sum(n) AS BIGINT) AS n_corrections, first(new_name ORDER BY n DESC, new_name) AS next_name
          FROM replacements GROUP BY name)
    WHERE n_corrections > (SELECT count(*) FROM {CORRECTED_NOTES_SQL} WHERE supplier_name = name)),
walks(name, reached, passed) AS (
    SELECT name, next_name, [name] FROM abandoned
    UNION ALL
    SELECT w.name, a.next_name, list_append(passed, reached)
    FROM walks w JOIN abandoned a ON a.name = reached WHERE NOT list_contains(passed, reached))
SELECT abandoned.*, reached AS final_name, CAST(len(passed) AS INTEGER) AS hops
FROM abandoned LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT name FROM abandoned)) USING (name)
"""


def merge_supplier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each supplier name in a store to its most frequent spelling and return the changes."""
    return corrections.merge_spellings(create_scratch_store(spark, data_dir, "notes"))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of supplier names with an edit distance of one or two."""
    return suppliers.find_similar_names(read_table(spark, data_dir, "notes"))


def cluster_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar supplier names into connected components and pick the most frequent name in each."""
    return suppliers.cluster_names(read_table(spark, data_dir, "notes"))
