"""Predefined queries that run the operators on a directory of tables. Each takes `(spark, data_dir)`.

Queries that can be expressed in SQL have a DuckDB reference query next to them; the tests compare the two results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import bpe
from docketry.llm.corpus import read_corpus_table
from docketry.llm.decontamination import flag_contamination
from docketry.llm.exact_dedup import find_exact_duplicates
from docketry.llm.jaccard import jaccard_classes
from docketry.llm.line_dedup import dedup_lines
from docketry.llm.page_archives import archive_pages, list_archived_pages
from docketry.llm.pseudonyms import pseudonymize
from docketry.llm.quality import classify_quality
from docketry.llm.repeats import remove_repeats
from docketry.llm.token_files import read_token_files, write_token_files
from docketry.llm.vocabulary import Vocabulary
from docketry.sources.scratch import new_scratch_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, Vocabulary(), end_id=0
    )
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its token IDs and decoded text."""
    vocabulary = Vocabulary()
    ids_json = F.to_json("ids").cast("binary")
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.substring(ids_json, 2, F.length(ids_json) - 2), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, returning per-document removal counts and a hash of the remaining bytes."""
    return remove_repeats(_read_documents(spark, data_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = min(doc_id) OVER copies AS kept, sha256(normal) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
    WINDOW copies AS (PARTITION BY normal)"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count at a Jaccard threshold of 0.9 on 3-word shingles."""
    return jaccard_classes(_read_documents(spark, data_dir), width=3, threshold=0.9)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing up to two substitutions."""
    return flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicates as revisit records, then read back and list the records."""
    output_dir = new_scratch_folder(spark, "archives")
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    return list_archived_pages(spark, output_dir)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize documents with `$PSEUDONYM_KEY`, falling back to a public example key that offers no protection."""
    return pseudonymize(
        _read_documents(spark, data_dir), os.environ.get("PSEUDONYM_KEY", "example key")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or within an edit distance of two."""
    return dedup_lines(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the labels of the 20% `held_out` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = classify_quality(
        _read_documents(spark, data_dir), labels, threshold=0.3
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")
