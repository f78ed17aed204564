"""Page layout analysis: locate tables, form fields and text blocks from pixels alone, without OCR.

Rule lines are removed first. The remaining foreground is segmented into text lines, which are split into spans at
gutters, all at the photo's native resolution. Lines form one block if rules enclose them together, or if they are
closely spaced and their spans align. The page must be upright and fill the photo.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Minimum foreground/background contrast in grey levels. Pages below it are treated as blank.
_MIN_CONTRAST = 48
# As fractions of page width: the minimum lengths of horizontal and vertical rules, the maximum thickness of a rule or
# of a break within a line, and the gap that counts as a gutter regardless of line height.
_RULE_ACROSS = 1 / 4
_RULE_DOWN = 1 / 8
_THIN = 1 / 200
_SURE_GUTTER = 1 / 50
# In line heights: the minimum gutter width, and the maximum gaps between text lines and between table rows.
_GUTTER, _TEXT_GAP, _ROW_GAP = 0.7, 1, 4
# Small pages are batched up to this many pixels, since per-call overhead would otherwise dominate.
_PIXELS_PER_STACK = 2**19

# `frame` identifies the page regions spanned by vertical rules; it is 0 outside them.
_LINES_SCHEMA = "array<struct<top int, bottom int, frame int, spans array<struct<left int, right int>>>>"


def _find_runs(
    mask: np.ndarray, min_gap: float | np.ndarray = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each run of true values, bridging gaps smaller than that row's `min_gap`."""
    rows, edges = np.nonzero(np.diff(mask, prepend=False, append=False))
    rows = rows[::2]
    starts = edges[::2]
    ends = edges[1::2]
    is_wide = starts[1:] - ends[:-1] >= np.broadcast_to(min_gap, len(mask))[rows[1:]]
    breaks = np.ones(len(rows) + 1, bool)
    breaks[1:-1] = is_wide | (rows[1:] != rows[:-1])
    return rows[breaks[:-1]], starts[breaks[:-1]], ends[breaks[1:]]


def _find_strokes(
    mask: np.ndarray, shortest: float = 0, longest: float = np.inf
) -> np.ndarray:
    """Return a mask of the horizontal foreground runs with lengths from `shortest` to `longest`, inclusive."""
    lengths = np.diff(np.flatnonzero(np.diff(mask, prepend=False, append=False)))[::2]
    strokes = np.zeros(mask.shape, bool)
    strokes[mask] = np.repeat((shortest <= lengths) & (lengths <= longest), lengths)
    return strokes


def _find_bands(mask: np.ndarray, min_gap: float = 1) -> tuple[np.ndarray, ...]:
    """Return the page, top and bottom of each band of foreground rows, plus a mask of its foreground columns."""
    _, height, width = mask.shape
    pages, tops, bottoms = _find_runs(mask.any(axis=2), min_gap)
    return (
        pages,
        tops,
        bottoms,
        np.logical_or.reduceat(mask.reshape(-1, width), pages * height + tops),
    )


def _build_struct_lists(
    parent_indices: np.ndarray, n_parents: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build one list of structs per parent. The field values must be sorted by parent index."""
    offsets = pa.array(
        np.searchsorted(parent_indices, np.arange(n_parents + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _detect_lines(batch: np.ndarray) -> pa.ListArray:
    """Detect the text lines of each page in a (pages, rows, columns, channels) array, structured as `_LINES_SCHEMA`."""
    grey = reduce(np.minimum, np.moveaxis(batch, 3, 0)[:3])
    n_pages, height, width = grey.shape
    darkest, background = np.percentile(grey.reshape(n_pages, -1), [0.1, 90], axis=1)
    thresholds = np.where(
        background - darkest < _MIN_CONTRAST, 0, np.ceil((darkest + background) / 2)
    ).astype(np.uint8)
    foreground = grey < thresholds[:, None, None]
    max_thickness = max(width * _THIN, 1)
    horizontal_rules = _find_strokes(
        _find_strokes(foreground, width * _RULE_ACROSS).mT, longest=max_thickness
    ).mT
    vertical_rules = _find_strokes(
        _find_strokes(foreground.mT, width * _RULE_DOWN).mT, longest=max_thickness
    )

    frames = np.zeros((n_pages, height), int)
    pages, tops, bottoms, columns = _find_bands(vertical_rules)
    # Two vertical rules are only a border; at least three are needed to form columns.
    for band in np.flatnonzero(np.bincount(_find_runs(columns)[0]) > 2):
        frames[pages[band], tops[band] : bottoms[band]] = band + 1
    pages, tops, bottoms, columns = _find_bands(
        foreground & ~horizontal_rules & ~vertical_rules, 2 * max_thickness
    )
    lines, lefts, rights = _find_runs(
        columns, np.minimum(_GUTTER * (bottoms - tops), width * _SURE_GUTTER)
    )
    spans = _build_struct_lists(lines, len(tops), left=lefts, right=rights)
    return _build_struct_lists(
        pages, n_pages, top=tops, bottom=bottoms, frame=frames[pages, tops], spans=spans
    )


def _stack_pages_by_shape(
    pixels: pa.Array, widths: pa.Array, heights: pa.Array
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Batch pages of the same shape, yielding the input indices and the stacked array of each batch."""
    pages = [np.frombuffer(page.as_buffer(), np.uint8) for page in pixels]
    by_shape = defaultdict(list)
    for i, (height, width) in enumerate(zip(heights.to_pylist(), widths.to_pylist())):
        by_shape[height, width, len(pages[i])].append(i)
    for (height, width, _), indices in by_shape.items():
        batch_size = max(_PIXELS_PER_STACK // (height * width), 1)
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            yield batch_indices, np.concatenate(
                [pages[i] for i in batch_indices]
            ).reshape(len(batch_indices), height, width, -1)


def find_blocks(images: DataFrame) -> DataFrame:
    """Return the blocks of each `read_page_images` image, numbered top down, with their `kind` and pixel bounding box.

    A table has multiple rows and columns, or one row with at least three columns. A
    form field is one row with a label and a value. Everything else is text. A page
    without print produces one row of kind blank.
    """
    line_type = to_arrow_type(DataType.fromDDL(_LINES_SCHEMA))

    @F.arrow_udf(_LINES_SCHEMA)
    def detect_lines_udf(
        pixels: pa.Array, widths: pa.Array, heights: pa.Array
    ) -> pa.Array:
        indices, lines = [], [pa.array([], line_type)]
        for batch_indices, batch in _stack_pages_by_shape(pixels, widths, heights):
            indices += batch_indices
            lines.append(_detect_lines(batch).cast(line_type))
        return pa.concat_arrays(lines).take(np.argsort(indices))

    lines = images.select(
        "storage_path",
        F.explode_outer(detect_lines_udf("pixels", "width", "height")).alias("line"),
    )
    page_window = Window.partitionBy("storage_path").orderBy("line.top")
    line, prev_line = F.col("line"), F.col("above")
    overlaps = F.zip_with(
        "line.spans",
        "above.spans",
        lambda a, b: (a["left"] < b["right"]) & (b["left"] < a["right"]),
    )
    max_gap = (line["bottom"] - line["top"]) * F.when(
        F.size(line["spans"]) > 1, _ROW_GAP
    ).otherwise(_TEXT_GAP)
    is_aligned = F.forall(overlaps, lambda overlap: overlap) & (
        line["top"] - prev_line["bottom"] <= max_gap
    )
    continues_block = is_aligned | (
        (line["frame"] > 0) & (line["frame"] == prev_line["frame"])
    )
    blocks = (
        lines.withColumn("above", F.lag(line).over(page_window))
        .withColumn(
            "block_no",
            F.count_if(line.isNotNull() & ~continues_block.eqNullSafe(True)).over(
                page_window
            ),
        )
        .groupBy("storage_path", "block_no")
        .agg(
            F.min(F.array_min("line.spans.left")).alias("left"),
            F.min("line.top").alias("top"),
            F.max(F.array_max("line.spans.right")).alias("right"),
            F.max("line.bottom").alias("bottom"),
            F.count(line).alias("n_rows"),
            F.coalesce(F.max(F.array_size("line.spans")), F.lit(0)).alias("n_columns"),
        )
    )
    n_columns = F.col("n_columns")
    kind = (
        F.when(n_columns == 0, "blank")
        .when(n_columns == 1, "text")
        .when((n_columns == 2) & (F.col("n_rows") == 1), "form_field")
        .otherwise("table")
    )
    return blocks.select(
        "storage_path", "block_no", kind.alias("kind"), *blocks.columns[2:]
    )


def analyze_layout(files: DataFrame, images: DataFrame) -> DataFrame:
    """Return `find_blocks` output for every `storage_path` in `files`. Paths missing from `images` get kind undecodable."""
    blocks = files.select("storage_path").join(
        find_blocks(images), "storage_path", "left"
    )
    return blocks.fillna(
        {"kind": "undecodable", "block_no": 0, "n_rows": 0, "n_columns": 0}
    )
