"""Score photo quality offline, training on a subset labelled by an external check.

Photos are not decoded. The file structure shows whether they are complete, and
dark, washed-out or blank images are detected from their compressed data, which has
fewer bits per pixel and a different byte distribution than a page with sharp text.
"""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions import photos
from docketry.models.logistic import fit_logistic
from docketry.sources.scratch import materialize
from docketry.sources.tables import repartition_small_scan

_BYTE_CLASSES = 32


def _extract_photo_features(photo: bytes) -> list[float]:
    scans = (
        photo[end:]
        for marker, _, end in photos.jpeg_segments(photo)
        if marker == photos.START_OF_SCAN
    )
    scan_bytes = np.frombuffer(next(scans, b"").rstrip(b"\x00"), np.uint8)
    width, height = photos.jpeg_frame_size(photo) or (0, 0)
    histogram = np.bincount(
        scan_bytes // (256 // _BYTE_CLASSES), minlength=_BYTE_CLASSES
    ) / max(scan_bytes.size, 1)
    return [
        float(photo.startswith(photos.JPEG_SIGNATURE)),
        float(photo.startswith(photos.PNG_SIGNATURE)),
        float(scan_bytes.size > 0 and photos.jpeg_is_complete(photo)),
        math.log1p(width * height),
        math.log1p(8 * scan_bytes.size / max(width * height, 1)),
        *np.sqrt(histogram).tolist(),
    ]


def photo_features(content: Column | str = "content") -> Column:
    """Return a numeric feature array for binary content, whether or not it is a valid image."""

    @F.arrow_udf("array<double>")
    def extract_features(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_photo_features(photo or b"") for photo in contents.to_pylist()],
            pa.list_(pa.float64()),
        )

    return extract_features(content)


def score_pages(
    page_files: DataFrame, check_results: DataFrame, train_before: datetime
) -> DataFrame:
    """Return `storage_path`, `split` (train, test or unlabelled) and `pass_score` (0 to 1) for every file.

    The model is trained on check results from before `train_before`; later results are held out for evaluation.
    """
    split = F.when(F.col("checked_at") < train_before, "train").otherwise("test")
    labels = check_results.select(
        "storage_path", split.alias("split"), F.col("passed").alias("label")
    )
    features = materialize(
        repartition_small_scan(page_files).select(
            "storage_path", photo_features().alias("features")
        )
    )
    model = fit_logistic(
        features.join(labels.filter("split = 'train'"), "storage_path")
    )
    scores = features.select("storage_path", model.probability().alias("pass_score"))
    scored_pages = scores.join(labels, "storage_path", "left").fillna(
        "unlabelled", "split"
    )
    return scored_pages.select("storage_path", "split", "pass_score")
