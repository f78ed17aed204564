"""Byte-level BPE tokenization that encodes distinct words rather than whole texts.

The tokenizer never merges a character with following whitespace or a letter with following punctuation, and it uses
no lookbehind. Text can therefore be split at these boundaries without changing the resulting token ids.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from docketry.llm.batches import (
    to_binary_column,
    split_by_size,
    flatten_binary_column,
    sizes_to_offsets,
)
from docketry.sources.storage import Location

# The tokenizer is fastest on a few dozen words at a time.
_BYTES_PER_CALL = 2**9


class Vocabulary:
    """A serializable tokenizer definition that can be broadcast to executors."""

    def __init__(self, path: Location | None = None):
        """Load a `tokenizers` JSON file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        path = path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        self.definition = Path(path).read_text(encoding="utf-8")
        if not _supports_word_splitting(json.loads(self.definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        tokens = self.pieces()
        self.piece_sizes = np.zeros(max(tokens) + 1, np.int32)
        self.piece_sizes[list(tokens)] = [len(token) for token in tokens.values()]
        self.id_type = np.dtype("<u2" if max(tokens) < 2**16 - 1 else "<u4")

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from token id to token bytes."""
        spec = json.loads(self.definition)
        # The file stores printable Latin-1 bytes as is and maps the rest, in order, to code points from U+0100.
        escaped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 0x100))
        bpe_tokens = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in spec["model"]["vocab"].items()
        }
        return bpe_tokens | {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }


def _supports_word_splitting(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and spec["model"]["type"] == "BPE"
        and not spec["model"]["dropout"]
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and all(
            re.fullmatch(r"[<\[][^\s.,]*", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
    )


class Encoder:
    """Per-task tokenizer. Token ids are returned as binary values holding arrays of `Vocabulary.id_type`."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each word."""
        _, offsets = flatten_binary_column(words)
        id_chunks = [np.empty(0, self._vocabulary.id_type)]
        for start, stop in split_by_size(offsets, _BYTES_PER_CALL):
            batch = words[start:stop].to_pylist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, self._vocabulary.id_type))
        ids = np.concatenate(id_chunks)
        # Every byte belongs to exactly one token, so word boundaries can be recovered from the token sizes.
        return to_binary_column(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._vocabulary.piece_sizes[ids]), offsets
            ),
        )

    def encode_texts(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and their n + 1 offsets."""
        data, offsets = flatten_binary_column(texts)
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_column(data, boundaries).dictionary_encode()
        encoded = self.encode_words(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        ids, word_offsets = flatten_binary_column(encoded)
        id_type = self._vocabulary.id_type
        return (
            ids.view(id_type),
            word_offsets[np.searchsorted(boundaries, offsets)] // id_type.itemsize,
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length n + 1 marking the safe split points detectable without decoding the UTF-8 bytes."""
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    byte = data[2:]
    # Match visible ASCII or a two-byte character from U+00C0 upward; neither range contains whitespace.
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte < 0xE0)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_visible & ((byte == ord(" ")) | (byte == ord("\n")))
    is_boundary[2:-1] |= after_letter & ((byte == ord(".")) | (byte == ord(",")))
    return is_boundary
