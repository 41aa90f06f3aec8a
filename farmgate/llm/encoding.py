"""Batch tokenization that encodes each distinct word only once.

A byte-level BPE tokenizer never merges across word boundaries, so a text can be split into pieces
and their token ids concatenated. Most pieces repeat, so this is several times faster than encoding
each text and produces the same ids. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farmgate.llm.words import flatten_to_bytes

_PIECE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
# Cache size limit: about a million pieces. A dict would need three times as much memory.
_MAX_REMEMBERED_BYTES = 48 << 20
# The pre-tokenizer treats a run of letters as one word, so it can go directly to the BPE model.
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level alphabet: printable bytes map to themselves, the rest to code points after U+00FF.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class BatchEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, untruncated."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._cuts = _build_safe_split_table(json.loads(tokenizer_json))
        self._known = _PIECE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts is not None and len(data):
            is_boundary[1:-1] = self._cuts[
                np.ndarray(len(data) - 1, ">u2", data, strides=(1,))
            ]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        ids, byte_offsets = flatten_to_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            byte_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ChunkedArray:
        """Return packed token ids for distinct pieces, caching new entries if they fit."""
        cache_hits = self._known.filter(pc.is_in(self._known["piece"], pieces))
        cache_misses = pieces.filter(pc.invert(pc.is_in(pieces, cache_hits["piece"])))
        encoded = [
            self._encode_piece(piece)
            for piece in cache_misses.to_numpy(zero_copy_only=False)
        ]
        new_entries = pa.table([cache_misses, encoded], schema=_PIECE_SCHEMA)
        if self._known.nbytes + new_entries.nbytes <= _MAX_REMEMBERED_BYTES and len(
            new_entries
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(pieces, lookup["piece"]))

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if self._cuts is not None and _LATIN_WORD_PATTERN.fullmatch(text):
            symbols, _ = codecs.charmap_decode(piece, "strict", _BYTE_SYMBOLS)
            ids = [token.id for token in self._model.tokenize(symbols)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def _build_safe_split_table(definition: dict) -> np.ndarray | None:
    """Build a lookup table marking the byte pairs that no token can span.

    Texts are split before a space or newline not preceded by whitespace, and before a comma or
    period that follows a letter. Returns None if safe splits are unknown for this tokenizer.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<[^\s.,]+>", token["content"])
            and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in definition.get("added_tokens", ())
        )
    )
    if not is_plain_byte_level:
        return None
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e"
    ]
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[[char.encode()[-1] for char in whitespace]] = False
    can_split[
        np.ix_([byte for byte in range(128) if chr(byte).isalpha()], list(b".,"))
    ] = True
    return can_split.ravel()
