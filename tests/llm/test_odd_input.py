"""Test that every document operator follows the input contract defined in `docketry.llm.corpus`."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docketry.llm import bpe
from docketry.llm.decontamination import flag_contamination
from docketry.llm.exact_dedup import find_exact_duplicates
from docketry.llm.jaccard import jaccard_classes
from docketry.llm.line_dedup import dedup_lines
from docketry.llm.pseudonyms import pseudonymize
from docketry.llm.quality import classify_quality
from docketry.llm.repeats import remove_repeats
from docketry.llm.token_files import read_token_files, write_token_files
from docketry.llm.vocabulary import Vocabulary
from docketry.sources.scratch import new_scratch_folder
from tests.llm.corpora import with_conflicting_columns
from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
TEXT = " ".join(f"word{number}" for number in range(30))


def token_files(docs):
    folder = new_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, Vocabulary())
    return read_token_files(docs.sparkSession, folder)


OPERATORS = {
    "decontamination": lambda docs: flag_contamination(
        docs, docs.selectExpr("1 AS item_id", "*")
    ),
    "token files": token_files,
    "repeats": remove_repeats,
    "pseudonyms": lambda docs: pseudonymize(docs, "a key"),
    "lines": dedup_lines,
    "exact duplicates": find_exact_duplicates,
    "quality": lambda docs: classify_quality(
        docs, docs.selectExpr("*", "1 AS quality")
    ),
    "bpe": lambda docs: bpe.decode(bpe.encode(docs, Vocabulary()), Vocabulary()),
    "jaccard": jaccard_classes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_normalizes_dirty_input_and_handles_empty_input(spark, name):
    clean_df = frame(spark, DOCUMENTS_SCHEMA, [(1, TEXT), (2, TEXT), (3, ""), (4, "a")])
    dirty_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (2, TEXT),
            (1, TEXT),
            (1, TEXT),
            (3, None),
            (4, "b"),
            (4, "a"),
            (None, TEXT),
            (None,),
        ],
    )
    with ThreadPoolExecutor() as pool:
        inputs = [
            clean_df,
            with_conflicting_columns(dirty_df),
            frame(spark, DOCUMENTS_SCHEMA, []),
        ]
        expected, actual, empty_result = pool.map(
            lambda docs: OPERATORS[name](docs).toArrow().sort_by("doc_id"), inputs
        )
    assert expected["doc_id"].to_pylist() == [1, 2, 3, 4]
    assert actual.to_pylist() == expected.to_pylist()
    assert len(empty_result) == 0 and empty_result.column_names == expected.column_names
