"""Explicit schemas for the input tables and the store. Schema inference is never used."""

NOTES = "note_id string, note_number string, supplier_name string, received_on date, entered_at timestamp"
ATTACHMENTS = "photo_id string, note_id string, storage_path string"
PAGE_FILES = "storage_path string, modified_at timestamp, content binary"
PAGE_VERDICTS = "storage_path string, checked_at timestamp, passed int"
SUBMISSIONS = (
    "submission_id string, note_number string, supplier_name string, received_on date, "
    "pages array<binary>, submitted_at timestamp"
)
CAPTURE_EVENTS = (
    "session_id bigint, seq bigint, ts timestamp, action string, capture_key bigint, content binary, "
    "note_number string, supplier_name string, received_on date"
)
RENAMES = "seq bigint, note_id string, new_name string, requested_at timestamp"
SEARCH_REQUESTS = "request_id bigint, requested_at timestamp, supplier_term string, number_term string"

TABLES = {
    "notes": NOTES,
    "attachments": ATTACHMENTS,
    "page_files": PAGE_FILES,
    "page_verdicts": PAGE_VERDICTS,
    "submissions": SUBMISSIONS,
    "capture_events": CAPTURE_EVENTS,
    "renames": RENAMES,
    "search_requests": SEARCH_REQUESTS,
}

# `submission_id` is null for imported notes; `last_seq` identifies the rename request that set the current name.
STORED_NOTES = f"{NOTES}, submission_id string, last_seq bigint, entry_month string"
STORED_ATTACHMENTS = (
    f"{ATTACHMENTS}, page_index int, check_warning string, entry_month string"
)
RECEIPTS = "submission_id string, status string, note_id string"
CORRECTIONS = (
    "batch string, note_id string, seq bigint, old_name string, new_name string"
)
WARNINGS = "submission_id string, page_no int, warning string"
REPLACEMENTS = "note_id string, kept_id string"
