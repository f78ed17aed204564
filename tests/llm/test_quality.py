import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm import queries
from docketry.llm.quality import FourierFeatures, classify_quality, isotonic_regression
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, assign_doc_ids
from tests.support import frame


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return collect_by_id(
        queries.quality_scores(spark, sample_dir), "held_out", "score", "predicted"
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0).of(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    fitted = isotonic_regression(
        np.array([0, 0.9, 0.6, 0.1, 1]), np.array([1, 1, 1, 3, 1])
    )
    assert fitted == pytest.approx([0, 0.36, 0.36, 0.36, 1])


def test_classifies_held_out_documents_accurately(spark, sample_dir, scores):
    for doc_id, (held_out, score, predicted) in scores.items():
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    labels = collect_by_id(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "quality"
    )
    for label in (0, 1):
        held_out = [
            scores[doc_id][2]
            for doc_id in labels
            if labels[doc_id] == label and scores[doc_id][0]
        ]
        assert held_out.count(label) >= 0.9 * len(held_out) > 0


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path, scores
):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rerun_scores = collect_by_id(queries.quality_scores(spark, str(tmp_path)), "score")
    assert rerun_scores == pytest.approx(
        {doc_id: score for doc_id, (_, score, _) in scores.items()}, abs=1e-6
    )


@pytest.mark.parametrize(
    ("qualities", "score"), [([], 0.5), ([None, 7], 0.5), ([1, 1], 1), ([0], 0)]
)
def test_uninformative_labels_yield_constant_score(spark, qualities, score):
    texts = assign_doc_ids(EDGE_CASE_TEXTS)
    labels = frame(
        spark,
        "doc_id bigint, quality int",
        [(None, 1), *((min(texts), quality) for quality in qualities)],
    )
    assert collect_by_id(
        classify_quality(documents(spark, texts), labels), "score"
    ) == dict.fromkeys(texts, score)
