import struct
import zlib

import numpy as np
import pytest

from docketry.operators.layout import analyze_layout, find_blocks
from docketry.sources.page_folder import read_page_images, write_page_files
from tests.support import frame, collect_rows


def make_png(pixels):
    def make_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, 2, 0, 0, 0)
    scanlines = b"".join(
        b"\0" + row.astype(np.uint8).repeat(3).tobytes() for row in pixels
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + make_chunk(b"IHDR", header)
        + make_chunk(b"IDAT", zlib.compress(scanlines))
        + make_chunk(b"IEND", b"")
    )


@pytest.mark.parametrize("zoom", [1, 2])
def test_detects_blocks_in_synthetic_page(spark, tmp_path, zoom):
    background = np.random.default_rng(0).integers(200, 230, (805, 600))
    page = background.copy()
    page[50:90, 100:500:2] = 20
    page[120:130, 50:150] = page[120:130, 300:420] = 20
    for left in (50, 250, 450):
        page[200:300:3, left : left + 100] = 20
    zoomed = page.repeat(zoom, 0).repeat(zoom, 1)
    photos = {
        "a page+1%.jpg": make_png(zoomed),
        "blank.jpg": make_png(background),
        "empty.jpg": b"",
        "junk.jpg": b"junk",
    }
    files = frame(
        spark,
        "page_files",
        [(f"/pages/{name}", None, photo) for name, photo in photos.items()],
    )

    blocks = analyze_layout(
        write_page_files(files, tmp_path), read_page_images(spark, tmp_path)
    )
    sorted_blocks = collect_rows(
        blocks.orderBy("storage_path", "block_no"),
        "kind",
        "n_columns",
        "left",
        "top",
        "right",
        "bottom",
    )
    assert [
        (kind, n_columns, *(edge // zoom for edge in bbox if edge))
        for kind, n_columns, *bbox in sorted_blocks
    ] == [
        ("text", 1, 100, 50, 499, 90),
        ("form_field", 2, 50, 120, 420, 130),
        ("table", 3, 50, 200, 550, 300),
        ("blank", 0),
        ("undecodable", 0),
        ("undecodable", 0),
    ]


def test_detects_ruled_spaced_and_tight_tables_as_single_blocks(spark, tmp_path):
    ruled, spaced, tight = np.full((3, 1600, 1200), 220)
    for top in range(200, 500, 60):
        for left in (100, 400, 700):
            ruled[top + 20 : top + 40, left + 20 : left + 200 : 2] = 20
        spaced[top : top + 20, 100 : 100 + top : 2] = spaced[
            top : top + 20, 700:900:2
        ] = 20
        for left in range(100, 700, 150):
            tight[top // 3 : top // 3 + 8, left : left + 143 : 2] = 20
    ruled[330:360, 420:600] = ruled[340:360, 720:900] = 220
    ruled[200:501:60, 100:1001] = ruled[200:501, 100:1001:300] = 20
    pages = {"ruled": ruled, "spaced": spaced, "tight": tight}
    files = frame(
        spark,
        "page_files",
        [(f"/pages/{name}", None, make_png(page)) for name, page in pages.items()],
    )

    blocks = analyze_layout(
        write_page_files(files, tmp_path), read_page_images(spark, tmp_path)
    )
    assert sorted(
        collect_rows(blocks, "storage_path", "kind", "n_rows", "n_columns")
    ) == [
        ("/pages/ruled", "table", 5, 3),
        ("/pages/spaced", "table", 5, 2),
        ("/pages/tight", "table", 5, 4),
    ]


def test_read_page_images_matches_image_source_without_driver_listing(spark, tmp_path):
    # Both the valid and the corrupt photos are synthetic.
    rng = np.random.default_rng(1)
    photos = {
        f"{n}.jpg": make_png(rng.integers(256, size=(3 + n, 9 - n))) for n in range(5)
    }
    photos |= {
        ".hidden.jpg": photos["0.jpg"],
        "_hidden.jpg": photos["0.jpg"],
        "cut.jpg": photos["0.jpg"][:50],
    }
    write_page_files(
        frame(
            spark,
            "page_files",
            [(f"/pages/{name}", None, photos[name]) for name in photos],
        ),
        tmp_path,
    )

    images = read_page_images(spark, tmp_path)
    assert not [file for file in images.inputFiles() if "/pages/" in file]
    reference_images = spark.read.load(
        str(tmp_path / "pages"), "image", dropInvalid=True
    )
    expected = collect_rows(
        reference_images, "image.origin", "image.width", "image.height", "image.data"
    )
    assert len(expected) == 5
    assert sorted(collect_rows(images)) == sorted(
        (uri[uri.rindex("/pages/") :], *image) for uri, *image in expected
    )


def test_batched_pages_are_segmented_independently(spark):
    pages, expected = [], []
    for n in range(30):
        page = np.full((40 + n % 2, 100), 120 + 4 * n, np.uint8)
        top = n % 3 * 15
        if n % 5:
            page[top : top + 10, n : n + 20] = 4 * n
        pages.append((f"{n:02}", 100, len(page), page.tobytes()))
        expected.append(
            (f"{n:02}", "text", n, top, top + 10)
            if n % 5
            else (f"{n:02}", "blank", None, None, None)
        )
    images = frame(
        spark, "storage_path string, width int, height int, pixels binary", pages
    ).coalesce(1)
    assert (
        sorted(
            collect_rows(
                find_blocks(images), "storage_path", "kind", "left", "top", "bottom"
            )
        )
        == expected
    )
