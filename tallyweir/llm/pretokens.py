"""Split texts into pre-tokens, the spans within which a byte-level BPE tokenizer applies merges.

Text is repetitive, so each batch is split into pieces at boundaries that no pre-token can cross, and the pieces are
deduplicated before normalization and pre-tokenization. Results per distinct pre-token are then mapped back to texts.
"""

import codecs
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyweir.llm.batches import (
    to_binary_array,
    to_list_array,
    concat_chunks,
    flatten_strings,
    flatten_lists,
    sizes_to_offsets,
    chunk_ranges,
)

# Large enough for most words to repeat, and small enough to keep worker memory within a few hundred megabytes.
CHUNK_BYTES = 16 << 20
# Steps that allocate several arrays per byte or piece don't benefit from deduplication, so they use smaller chunks.
_ITEMS_AT_ONCE = 1 << 18

# Vocabularies encode bytes as printable characters: printable Latin-1 bytes as themselves, the rest from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
BYTE_ALPHABET = "".join(chr(_BYTE_TO_CODEPOINT.get(byte, byte)) for byte in range(256))
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Two common configs with known safe split points: words with their leading space, and lowercased words without it.
_BYTE_LEVEL_CONFIG = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_SPLIT_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_ASCII_WHITESPACE = " \t\n\v\f\r"

# Bit flags for the two kinds of safe split point. A split requires the bytes on both sides to share a flag.
_ENDS_WORD, _ENDS_LETTERS = 1, 2


def read_tokenizer_file(path: str) -> dict:
    """Load and validate a byte-level BPE tokenizer config from a ``tokenizers`` JSON file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if config["model"].get("type") != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer.")
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        raise ValueError(f"{path} has added tokens that are not matched literally.")
    return config


def bytes_to_token_string(data: bytes) -> str:
    """Convert raw bytes to a token string in the byte-level alphabet."""
    return codecs.charmap_decode(data, "strict", BYTE_ALPHABET)[0]


def token_string_to_bytes(token: str) -> bytes:
    """Convert a token string in the byte-level alphabet back to raw bytes."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class PreTokens:
    """A dictionary-encoded batch: texts index into distinct pieces, and pieces into special tokens and ``words``."""

    words: pa.Array
    special_ids: np.ndarray
    parts_of_piece: pa.Array
    pieces_of_text: pa.Array

    def ids_per_text(self, ids_per_word: pa.Array) -> pa.Array:
        """Return the token ids of each text, given the token ids of each distinct word."""
        special_tokens = to_list_array(
            self.special_ids, np.arange(len(self.special_ids) + 1)
        )
        ids = pa.concat_arrays([special_tokens, ids_per_word])
        for mapping in self.parts_of_piece, self.pieces_of_text:
            chunks = [ids[:0]]
            for indices, offsets in _iter_list_chunks(mapping):
                gathered = ids.take(indices)
                chunks.append(
                    to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])
                )
            ids = concat_chunks(chunks)
        return ids

    def count_per_text(self, count_per_word: np.ndarray) -> np.ndarray:
        """Return the token count of each text, given the token count of each distinct word."""
        counts = np.append(np.ones(len(self.special_ids), np.int64), count_per_word)
        for mapping in self.parts_of_piece, self.pieces_of_text:
            sums = [
                np.diff(sizes_to_offsets(counts[indices])[offsets])
                for indices, offsets in _iter_list_chunks(mapping)
            ]
            counts = np.concatenate([counts[:0], *sums])
        return counts


class PreTokenizer:
    """Run the tokenizer steps that precede merging: special token matching, normalization and pre-tokenization.

    For configs with no known safe split points, each text is processed as one piece. This is slower but still exact.
    """

    def __init__(self, config: dict):
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_ids = np.array(list(special_tokens.values()), np.int32)
        # The byte 0xFF never occurs in UTF-8, so these names cannot collide with pre-tokens.
        self._special_names = {
            content: b"\xff" + content.encode() for content in special_tokens
        }
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        without_merges = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._steps = Tokenizer.from_str(json.dumps(config | without_merges))
        pipeline = (config["normalizer"], config["pre_tokenizer"])
        is_wordlike = re.compile(f"[{_ASCII_WHITESPACE}{_LATIN_LETTERS}]+").fullmatch
        self._is_known = pipeline in (
            _BYTE_LEVEL_CONFIG,
            _WORD_SPLIT_CONFIG,
        ) and not any(map(is_wordlike, special_tokens))
        self._drops_space = pipeline == _WORD_SPLIT_CONFIG
        self._before, self._after = _build_split_tables(
            "".join(special_tokens).encode() if self._is_known else bytes(range(256))
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Split a batch of non-null texts into pre-tokens."""
        pieces, pieces_of_text = self._distinct_pieces(texts)
        is_plain = self._is_plain_word(pieces)
        plain_words = pieces.filter(is_plain)
        if self._drops_space:
            plain_words = pc.utf8_lower(pc.ascii_ltrim_whitespace(plain_words))
        plain_parts = to_list_array(
            plain_words.cast(pa.binary()), np.arange(len(plain_words) + 1)
        )
        other_parts = (
            list(self._parts(piece)) for piece in pieces.filter(~is_plain).to_pylist()
        )
        parts = pa.concat_arrays([plain_parts, pa.array(other_parts, plain_parts.type)])
        parts = parts.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

        n_specials = len(self._special_ids)
        special_names = pa.array(list(self._special_names.values()), pa.binary())
        encoded = pa.concat_arrays([special_names, parts.flatten()]).dictionary_encode()
        parts_of_piece = to_list_array(
            encoded.indices[n_specials:], parts.offsets.to_numpy()
        )
        return PreTokens(
            encoded.dictionary[n_specials:],
            self._special_ids,
            parts_of_piece,
            pieces_of_text,
        )

    def _distinct_pieces(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        data, offsets = flatten_strings(texts)
        ranges = chunk_ranges(np.diff(offsets), _ITEMS_AT_ONCE)
        starts = (
            self._piece_starts(texts[start:stop]) + np.int32(offsets[start])
            for start, stop in ranges
        )
        boundaries = np.concatenate([*starts, offsets[-1:]], dtype=np.int32)
        encoded = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        return encoded.dictionary, to_list_array(
            encoded.indices, np.searchsorted(boundaries, offsets.astype(np.int32))
        )

    def _piece_starts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._safe_cuts(data)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary[:-1]).astype(np.int32)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        end_flags = np.frombuffer(bytearray(data).translate(self._before), np.uint8)
        # The lead byte 0xC3 covers the Latin-1 letters, plus the multiplication and division signs.
        latin_pos = np.flatnonzero(data == 0xC3) + 1
        end_flags[latin_pos] = np.where(
            np.isin(data[latin_pos], [0x97, 0xB7]),
            _ENDS_WORD,
            _ENDS_WORD | _ENDS_LETTERS,
        )
        # No two-byte character above Latin-1 is whitespace.
        end_flags[np.flatnonzero((data >= 0xC4) & (data <= 0xDF)) + 1] = _ENDS_WORD
        return (
            end_flags[:-1]
            & np.frombuffer(data.tobytes().translate(self._after), np.uint8)[1:]
        )

    def _is_plain_word(self, pieces: pa.Array) -> np.ndarray:
        """Flag pieces that are a single Latin-1 word, the common case. Both known configs map them to one pre-token."""
        prefix_pattern = f"[{_ASCII_WHITESPACE}]*" if self._drops_space else " ?"
        is_word = pc.match_substring_regex(
            pieces, f"^{prefix_pattern}[{_LATIN_LETTERS}]+$"
        )
        return is_word.to_numpy(zero_copy_only=False) & self._is_known

    def _parts(self, piece: str) -> Iterator[bytes]:
        normalizer = self._steps.normalizer
        pre_tokenizer = self._steps.pre_tokenizer
        for i, segment in enumerate(self._special_pattern.split(piece)):
            if i % 2:
                yield self._special_names[segment]
            elif segment:
                normalized = (
                    normalizer.normalize_str(segment)
                    if normalizer is not None
                    else segment
                )
                yield from (
                    token_string_to_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )


def _iter_list_chunks(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened values and offsets of each chunk of consecutive lists."""
    return (
        flatten_lists(lists[start:stop])
        for start, stop in chunk_ranges(np.diff(lists.offsets), _ITEMS_AT_ONCE)
    )


def _build_split_tables(no_split_before: bytes) -> tuple[bytes, bytes]:
    """Build byte lookup tables that allow a split between a word and whitespace, or a letter and an ASCII non-letter."""
    before, after = bytearray(256), bytearray(256)
    for byte in range(128):
        is_letter = chr(byte).isalpha()
        is_space = chr(byte) in _ASCII_WHITESPACE
        before[byte] = _ENDS_WORD * (byte > 0x20) | _ENDS_LETTERS * is_letter
        after[byte] = (
            0
            if byte in no_split_before
            else _ENDS_WORD * is_space | _ENDS_LETTERS * (not is_letter)
        )
    return bytes(before), bytes(after)
