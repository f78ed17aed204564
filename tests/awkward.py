"""Small synthetic test tables with a high rate of edge cases: ties, nulls, duplicates and unusual text."""

import random
from datetime import date, datetime, timedelta, timezone

from tests.support import make_jpeg, write_parquet

NAMES = [
    *["Éts Vorlanquet"] * 6,
    "ÉTS VORLANQUET",
    "Ets Vorlanquet",
    "E\N{COMBINING ACUTE ACCENT}ts Vorlanquet",
    "Société Frères",
    "societe frères",
    "L'Atelier 100% Végétal",
    'a, "b"\r\nc\\',
    "line\rbreak société",
    " padded société ",
    "null",
    "🚚",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "?",
    "",
    None,
]
NUMBERS = [
    *["BL-2025-1"] * 4,
    "bl-2025-1",
    "BL_2025_7",
    "x/25/17",
    "bl\n2025",
    'bl"25.,',
    "bl\\",
    "BL 100%",
    "",
    None,
]
PADDING = [
    "",
    "",
    "",
    " ",
    "\t\n",
    "\x1f",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}",
]
DATES = [
    *[date(2025, 3, 3)] * 4,
    date(2024, 12, 31),
    date(2026, 2, 1),
    date(1925, 3, 3),
    None,
]
TERMS = [
    None,
    "",
    " ",
    "%",
    "_",
    "___",
    "%_%",
    "e",
    "BL",
    "éts",
    "S V",
    "ts%quet",
    "b_%5",
    "100\\%",
    "100\\",
    "\\\\",
]
TERMS += [
    "a\\b",
    "\\_",
    "vorlanquet",
    "Éts Vorlanquet",
    "l'atelier 100% végétal",
    "25.",
    "(",
    "e_b",
    "🚚",
    "\\\\\\",
]

_MONTH_BOUNDARIES = [
    datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 2, 4, 7)
]


def _random_timestamp(rng):
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return (
        rng.choice(_MONTH_BOUNDARIES)
        + timedelta(minutes=10 * rng.randint(-9, 9))
        + jitter
    )


def _random_padded_text(rng, choices):
    text = rng.choice(choices)
    return None if text is None else rng.choice(PADDING) + text + rng.choice(PADDING)


def _random_photo(rng):
    return rng.choice(
        [
            b"",
            b"\xff\xd8",
            b"junk",
            make_jpeg(),
            *(make_jpeg(coded=bytes([rng.randrange(250)])) for _ in range(6)),
        ]
    )


def _random_path(rng, note_id, photo_id):
    index = rng.choice([0, 0, 0, 1, 1, 2, 10, "02", 1234567890])
    stem = f"{note_id}_{index}_{photo_id}"
    name_variants = [
        f"{stem}.JPG",
        f"{stem}.jpg.tmp",
        f"x_{stem}.jpg",
        f"_{stem}=.jpg",
        f".{stem}.jpg",
    ]
    return "/pages/" + rng.choice(
        [f"{stem}.jpg"] * 14 + name_variants + [f"a b%20+{photo_id}.jpg"]
    )


def generate_click_events(rng, n_events=400):
    """Generate click events in `seq` order, skewed so that about a third belong to one session."""
    rows, ts = [], _MONTH_BOUNDARIES[0]
    for seq in range(-5, n_events):
        ts += timedelta(minutes=rng.choice([0, 0, 0, 0, 1, 1, 5, 30, -20]))
        common_fields = (
            rng.choice([1, 1, 1, 2, 3, -4, rng.randrange(5, 30), rng.randrange(5, 30)]),
            3 * seq,
            ts,
        )
        capture_key = rng.choice([None, rng.randrange(60), 3 * seq + 3])
        add_event = (
            *common_fields,
            "add",
            capture_key,
            rng.choice([None, _random_photo(rng), _random_photo(rng)]),
        )
        save_event = (
            *common_fields,
            "save",
            rng.choice([None, 1]),
            None,
            _random_padded_text(rng, NUMBERS),
            _random_padded_text(rng, NAMES),
            rng.choice(DATES),
        )
        rows += [
            rng.choice(
                [add_event] * 7
                + [save_event] * 3
                + [(*common_fields, "clear", 1, b"stray")]
            )
        ] * rng.choice([1, 1, 1, 2])
    return rows


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)

    def random_note_id():
        return rng.choice(["n0", *(f"n{rng.randrange(165)}" for _ in range(3))])

    notes = [
        (
            f"n{i}",
            rng.choice(NUMBERS),
            rng.choice(NAMES),
            rng.choice(DATES),
            None if i % 13 == 5 else _random_timestamp(rng),
        )
        for i in range(150)
    ]
    attachments = []
    for i in range(300):
        note_id = random_note_id()
        path = (
            rng.choice(attachments)[2]
            if i % 11 == 10
            else _random_path(rng, note_id, f"p{i}")
        )
        attachments.append((f"p{i}", note_id, path))
    referenced_paths = [path for _, _, path in attachments if rng.random() < 0.9]
    orphan_paths = [
        _random_path(rng, random_note_id(), f"p{rng.randrange(290, 320)}")
        for _ in range(80)
    ]
    files = [
        (path, _random_timestamp(rng), _random_photo(rng))
        for path in dict.fromkeys(referenced_paths + orphan_paths)
    ]

    submissions, renames = [], []
    for i in range(70):
        pages = [
            rng.choice([None, _random_photo(rng), _random_photo(rng)])
            for _ in range(rng.choice([0, 1, 1, 2, 12]))
        ]
        form_fields = (
            _random_padded_text(rng, NUMBERS),
            _random_padded_text(rng, NAMES),
            rng.choice(DATES),
        )
        submissions += [
            (
                f"s_{i}/",
                *form_fields,
                None if i % 9 == 4 else pages,
                _random_timestamp(rng),
            )
        ] * rng.choice([1, 1, 3])
    for seq in rng.sample(range(-20, 400), 200):
        name = _random_padded_text(
            rng, NAMES + [f"passing name {i}" for i in range(40)]
        )
        renames += [(seq, random_note_id(), name, _random_timestamp(rng))] * rng.choice(
            [1, 1, 2]
        )

    tables = {
        "notes": notes,
        "attachments": attachments,
        "page_files": files,
        "page_verdicts": [
            (path, _random_timestamp(rng), int(len(content) > 9))
            for path, _, content in files[::3]
        ],
        "submissions": submissions,
        "capture_events": generate_click_events(rng),
        "renames": renames,
        "search_requests": [
            (
                i,
                _random_timestamp(rng),
                _random_padded_text(rng, TERMS),
                rng.choice(TERMS[:3] * 6 + TERMS),
            )
            for i in range(250)
        ],
    }
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", name, rng.sample(rows, len(rows)))
    return folder
