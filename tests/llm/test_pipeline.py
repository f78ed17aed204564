import random

import pytest

import corpus_pipeline
from tests.llm.corpora import collect_by_id, generate_text, with_conflicting_columns
from tests.support import frame, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

RNG = random.Random(0)
CLEAN_TEXTS = [generate_text(RNG, RNG.randint(150, 250)) for _ in range(40)]
LOW_QUALITY_TEXTS = [
    generate_text(RNG, 200).upper().replace(" ", "!! ") for _ in range(15)
]
FOOTER = generate_text(RNG, 8)
ITEM = generate_text(RNG, 20)
SPECIAL_CASE_TEXTS = {
    100: f"{CLEAN_TEXTS[30]}\n{FOOTER}",
    101: f"{CLEAN_TEXTS[31]}\n{FOOTER}s",
    102: CLEAN_TEXTS[0],
    103: f"{CLEAN_TEXTS[1]} and a little more",
    104: f"{CLEAN_TEXTS[32]} {ITEM}",
}
TEXTS = {**dict(enumerate(CLEAN_TEXTS[:30] + LOW_QUALITY_TEXTS)), **SPECIAL_CASE_TEXTS}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, "xx", None, len(text)) for doc_id, text in TEXTS.items()]
    write_parquet(corpus_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_parquet(
        corpus_dir / "labels.parquet",
        "doc_id bigint, quality int",
        [(i, int(i < 30)) for i in range(5, 40)],
    )
    write_parquet(
        corpus_dir / "benchmark.parquet", "item_id bigint, text string", [(1, ITEM)]
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, folder, tokenizer):
    retained_texts = {
        **dict(enumerate(CLEAN_TEXTS[:30])),
        100: SPECIAL_CASE_TEXTS[100],
        101: CLEAN_TEXTS[31],
    }
    expected = {
        doc_id: (text, tokenizer.encode(text).ids)
        for doc_id, text in retained_texts.items()
    }
    assert collect_by_id(corpus_pipeline.run(spark, folder), "text", "ids") == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_dirty_and_empty_input(spark, folder, name, stage):
    rows = [(1, SPECIAL_CASE_TEXTS[100])] * 2 + [
        (2, SPECIAL_CASE_TEXTS[101], "xx", "s", 9),
        (3, None),
        (4, ""),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, [*rows, (0, generate_text(RNG, 30_000))])
    )
    result = stage(spark, docs, folder)
    actual = collect_by_id(
        result, "text", result.columns[-1] if name == "bpe" else "n_chars"
    )
    assert actual.keys() == {0, 1, 2, 3, 4}
    assert name == "bpe" or result.dtypes == docs.dtypes
    assert name != "line_dedup" or actual[2] == (CLEAN_TEXTS[31], len(CLEAN_TEXTS[31]))
    assert stage(spark, frame(spark, DOCUMENTS_SCHEMA, []), folder).isEmpty()
