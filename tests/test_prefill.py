from datetime import date

from docketry.functions.photos import COMMENT, jpeg_comments
from docketry.operators.prefill import prefill_fields
from tests.support import frame, make_jpeg, collect_rows, make_jpeg_segment


def test_prefills_fields_by_majority_vote_across_pages(spark):
    # The pages are synthetic plain text, so the text reader only needs to decode the bytes.
    pages = {
        "misread": [
            "ETS VOR1ANQUET\nCommande n° 77 du 01/02/2025\nBon de livraison N° BL-2O25-1\nLivré le 3/2/2025",
            "BL n° : BL-2025-1\r\nPage 2",
            "BL n° BL-2025-1",
        ],
        "english": [
            "Supplier: Corsanoy Freres\nDelivery note no. 12/A\nDelivery date: 2025-12-31, dock 4"
        ],
        "unknown": ["Somebody Else Ltd\nReçu le 31.02.2025"],
    }
    rows = [
        (submission_id, None, None, None, [b"\xff", None, *map(str.encode, texts)])
        for submission_id, texts in pages.items()
    ]
    submissions = frame(spark, "submissions", [*rows, rows[0], ("no photos",)])
    supplier_names = [
        "Éts Vorlanquet",
        "Éts Vorlanquet",
        "Ets Vorlanquet",
        "Corsanoy Frères",
        "?",
        None,
    ]
    notes = frame(
        spark, "notes", [(f"n{i}", "1", name) for i, name in enumerate(supplier_names)]
    )

    assert sorted(collect_rows(prefill_fields(submissions, notes, bytes.decode))) == [
        ("english", "12/A", "Corsanoy Frères", date(2025, 12, 31)),
        ("misread", "BL-2025-1", "Éts Vorlanquet", date(2025, 2, 3)),
        ("no photos", None, None, None),
        ("unknown", None, None, None),
    ]


def test_extracts_text_from_jpeg_comments():
    assert (
        jpeg_comments(
            make_jpeg(
                before=make_jpeg_segment(COMMENT, "Reçu".encode())
                + make_jpeg_segment(COMMENT, b"le")
            )
        )
        == "Reçu\nle"
    )
    assert jpeg_comments(b"junk") == ""
