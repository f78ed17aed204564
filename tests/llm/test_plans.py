"""Tests for physical plan properties that only matter at scale."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from docketry.llm import jaccard
from docketry.llm.decontamination import flag_contamination
from docketry.llm.line_dedup import dedup_lines
from docketry.llm.pseudonyms import pseudonymize
from docketry.sources.scratch import materialize
from tests.llm.corpora import documents, assign_doc_ids, generate_text

NATIVE_OPERATORS = {
    "decontamination": lambda docs: flag_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "lines": dedup_lines,
    "pseudonyms": lambda docs: pseudonymize(docs, "a key"),
}


@pytest.fixture
def steps(monkeypatch):
    """Record the physical plan, columns and row count of every Parquet write during the test."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        df = writer._df
        original_parquet(writer, path)
        n_rows = df.sparkSession.read.parquet(path).count()
        writes.append(
            (df._jdf.queryExecution().executedPlan().toString(), df.columns, n_rows)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_plans_have_no_python_udfs_or_cross_joins(spark, steps, name):
    materialize(
        NATIVE_OPERATORS[name](
            documents(spark, assign_doc_ids([generate_text(random.Random(0), 30)] * 2))
        )
    )
    assert not [
        plan
        for plan, _, _ in steps
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    ]


def test_shared_segment_does_not_inflate_candidate_pairs(spark, steps):
    rng = random.Random(0)
    prefix = generate_text(rng, 40)
    dedup_lines(
        documents(
            spark,
            assign_doc_ids(
                [prefix + generate_text(rng, 60)[:150] for _ in range(1000)]
            ),
        )
    )
    pair_counts = [n_rows for _, columns, n_rows in steps if columns == ["a", "b"]]
    assert pair_counts and sum(pair_counts) < 1000


def test_near_duplicate_line_cluster_avoids_all_pairs_comparison(spark, steps):
    line = generate_text(random.Random(0), 30)[:30]
    variants = [
        line[:pos] + chr(0x400 + code) + line[pos + 1 :]
        for pos in range(30)
        for code in range(40)
    ]
    result = dedup_lines(documents(spark, assign_doc_ids(variants)))
    assert result.where("n_near_copies = 0").count() == 1
    pair_counts = [n_rows for _, columns, n_rows in steps if columns == ["a", "b"]]
    assert pair_counts and sum(pair_counts) < 40 * len(variants)


def test_jaccard_classes_searches_few_blocks_per_near_duplicate(spark, monkeypatch):
    search_counts = []
    original_search_blocks = jaccard._search_blocks

    def count_searches(blocked_df, other_blocks, *args):
        search_counts.append(blocked_df.selectExpr(f"explode({other_blocks})").count())
        return original_search_blocks(blocked_df, other_blocks, *args)

    monkeypatch.setattr(jaccard, "_search_blocks", count_searches)
    base = generate_text(random.Random(0), 80)
    texts = assign_doc_ids([f"{base} {i}" for i in range(1000)])
    classes_df = jaccard.jaccard_classes(
        documents(spark, texts), block_size=20, count_links=False
    )
    assert classes_df.where(f"component_id = {min(texts)}").count() == len(texts)
    assert 0 < sum(search_counts) <= 3 * len(texts)
