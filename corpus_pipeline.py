"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` contains the
`labels` and `benchmark` tables. All stages except the last preserve the input columns. Rows with a null `doc_id`
are dropped and the rest are deduplicated by `doc_id`, as described in `docketry.llm.corpus`. Extra columns and nulls
in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import bpe
from docketry.llm.corpus import (
    deduplicate_by_id,
    hint_document_join,
    read_corpus_table,
    materialize_and_clean_shuffle,
    select_document_texts,
)
from docketry.llm.decontamination import flag_contamination
from docketry.llm.jaccard import jaccard_classes
from docketry.llm.line_dedup import repeated_lines, remove_lines
from docketry.llm.quality import classify_quality
from docketry.llm.vocabulary import Vocabulary
from docketry.sources.scratch import discard, retain_scratch_folders, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. Keep all documents if there are no labels."""
    return _filter_by_doc_ids(
        docs,
        classify_quality(docs, read_corpus_table(spark, sf_dir, "labels")).filter(
            "predicted = 1"
        ),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines and update `n_chars`. Drop documents that become blank."""
    df = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    lines_to_remove = F.col("line_numbers")
    df = df.join(
        hint_document_join(repeated_lines(select_document_texts(docs))),
        "doc_id",
        "left",
    )
    df = df.withColumn("text", remove_lines(F.col("row.text"), lines_to_remove))
    df = df.filter(lines_to_remove.isNull() | F.col("text").rlike(r"\S"))
    n_chars = F.when(lines_to_remove.isNull(), F.col("row.n_chars")).otherwise(
        F.length("text")
    )
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return df.select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` per connected component, using a Jaccard threshold of 0.8 on five-word shingles."""
    components = jaccard_classes(docs, width=5, threshold=0.8, count_links=False)
    return _filter_by_doc_ids(docs, components.filter("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    flags = flag_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return _filter_by_doc_ids(docs, flags.filter("NOT contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE and return `doc_id`, token `ids`, decoded `text` and `n_tokens`."""
    vocabulary = Vocabulary()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet and retaining only the final one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            result = retain_scratch_folders(
                materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
            )
        discard(docs)
        docs = result
    return docs


def _filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    unique_docs = deduplicate_by_id(docs)
    ids = hint_document_join(
        materialize_and_clean_shuffle(selected_docs.select("doc_id"))
    )
    return unique_docs.join(ids, unique_docs["doc_id"] == ids["doc_id"], "left_semi")
