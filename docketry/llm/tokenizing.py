"""Encode texts to token ids and back, exactly as a byte-level BPE tokenizer file prescribes.

The file's normaliser and word splitter come from the tokenizers library, so that both agree on
every Unicode detail. The merging is done by ``BacktrackingEncoder``, and the decoding by a table of
offsets. Neither direction shuffles anything.
"""

import json
import re
import string
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docketry.llm.bpe import BacktrackingEncoder
from docketry.llm.workers import (
    apply_batch_udf,
    decoded,
    apply_text_udf,
    kept_for_stage,
)

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_BYTE_DECODER = dict(
    enumerate(
        (b for b in range(256) if chr(b).isspace() or not chr(b).isprintable()),
        start=256,
    )
)

# Added to the last byte of a word when the vocabulary uses an end-of-word suffix.
_END_OF_WORD_OFFSET = 256

# Letters whose normalisation, category and lowercase form are the same in every Unicode version.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LEADING_WORD_PATTERN = f"^(?P<word>[{_LATIN_LETTERS}]+)(?P<rest>(?:[[:punct:]].*)?)$"


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``ids`` with the token ids of each row's full ``text``.

    No special tokens are inserted, but any that appear in the text are mapped to their ids. Null
    or empty text yields an empty list. All rows and other columns are preserved.
    """
    definition = read_tokenizer(tokenizer_path)
    ids = apply_text_udf(
        docs, lambda texts: text_encoder(definition).encode(texts), "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded`` with the text of each row's ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null list yields an empty string. If the tokenizer file
    defines no decoder, the raw vocabulary tokens are joined with spaces.
    """
    definition = read_tokenizer(tokenizer_path)
    ids = col("ids").cast("array<int>")
    texts = apply_batch_udf(
        df, ids, lambda batch: _load_token_table(definition).decode(batch), "string"
    )
    return df.withColumn("decoded", texts)


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` using one Python worker per task instead of two."""
    definition = read_tokenizer(tokenizer_path)

    def encode_and_decode(texts: list[bytes]) -> pa.StructArray:
        ids = text_encoder(definition).encode(texts)
        decoded_texts = pa.array(_load_token_table(definition).decode(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded_texts], ["ids", "decoded"])

    result = apply_text_udf(
        docs, encode_and_decode, "struct<ids array<int>, decoded string>"
    )
    return docs.withColumns({name: result[name] for name in ("ids", "decoded")})


def read_tokenizer(tokenizer_path: str) -> str:
    """Return the JSON text of a tokenizer file, validating that it uses only supported features."""
    definition = Path(tokenizer_path).read_text("utf-8")
    settings = json.loads(definition)
    model = settings["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in unsupported_flags
        )
        or "ByteLevel" not in json.dumps(settings["pre_tokenizer"])
        or (settings["decoder"] and settings["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return definition


class TextEncoder:
    """Batch text encoder that processes each distinct space-delimited segment only once."""

    def __init__(self, settings: dict[str, Any]):
        model = settings["model"]
        special_tokens = settings["added_tokens"]
        vocabulary = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        symbol_to_id = {
            ord(_to_bytes(token[0])) + _END_OF_WORD_OFFSET * (len(token) > 1): token_id
            for token, token_id in vocabulary.items()
            if token[1:] in ("", self._word_end)
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = ((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs)
        self._encoder = BacktrackingEncoder(symbol_to_id, merges)

        empty_model = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(settings | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str

        self._special_ids = pa.array(
            [[token["id"]] for token in special_tokens], pa.list_(pa.int32())
        )
        self._specials = {
            token["content"]: index for index, token in enumerate(special_tokens)
        }
        escaped_tokens = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._at_specials = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")

        # Fast path: if the tokenizer drops spaces and lowercases, Arrow does nearly all splitting.
        folds_case = self._words(f" {_LATIN_LETTERS}.") == [
            _LATIN_LETTERS.lower().encode(),
            b".",
        ]
        self._is_simple = folds_case and all(
            re.fullmatch(r"[<\[]\S*", token) for token in self._specials
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        segments = self._stretches([decoded(text) for text in texts])
        distinct = segments.flatten().dictionary_encode()
        words, remainders = (
            part.dictionary_encode() for part in self._peel(distinct.dictionary)
        )
        encoded_parts = [
            self._encode_words(words.dictionary),
            self._encode_any(remainders.dictionary),
        ]
        index_pairs = np.column_stack(
            [words.indices, remainders.indices.to_numpy() + len(encoded_parts[0])]
        )
        ids = pa.concat_arrays(encoded_parts).take(index_pairs.ravel())
        ids = _concat_lists(ids, np.arange(0, len(ids) + 1, 2))
        return _concat_lists(ids.take(distinct.indices), segments.offsets)

    def _stretches(self, texts: list[str]) -> pa.ListArray:
        """Split texts into segments at word boundaries. Retained spaces prefix the next word."""
        if self._is_simple:
            return pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        split_texts = map(self._at_specials.split, texts)
        segments = [
            [segment for part in parts for segment in re.split("(?= [!-~])", part)]
            for parts in split_texts
        ]
        return pa.array(segments, pa.list_(pa.string()))

    def _peel(self, segments: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
        """Split each segment into its leading Latin word (fast path only) and the remainder."""
        if not self._is_simple:
            return pa.repeat("", len(segments)), segments
        word, remainder = pc.extract_regex(segments, _LEADING_WORD_PATTERN).flatten()
        return pc.utf8_lower(word).fill_null(""), pc.coalesce(remainder, segments)

    def _words(self, text: str) -> list[bytes]:
        return [_to_bytes(word) for word, _ in self._split_words(self._normalize(text))]

    def _encode_any(self, segments: pa.StringArray) -> pa.ListArray:
        """Encode segments that may contain special tokens, multiple words or any characters."""
        item_to_index: dict[str | bytes, int] = dict(self._specials)
        indices, offsets = [], [0]
        for segment in segments.to_pylist():
            for part in self._at_specials.split(segment):
                items = [part] if part in self._specials else self._words(part)
                indices += (
                    item_to_index.setdefault(item, len(item_to_index)) for item in items
                )
            offsets.append(len(indices))
        words = pa.array(list(item_to_index)[len(self._specials) :], pa.binary())
        ids = pa.concat_arrays([self._special_ids, self._encode_words(words)])
        return _concat_lists(ids.take(pa.array(indices, pa.int64())), offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.binary())
        lengths = pc.binary_length(words).to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        (joined_bytes,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), b""
        )
        symbols = np.frombuffer(joined_bytes.as_py(), np.uint8).astype(np.int16)
        if self._word_end:
            symbols[offsets[1:][lengths > 0] - 1] += _END_OF_WORD_OFFSET
        ids, id_offsets = self._encoder.encode(symbols, offsets)
        return pa.ListArray.from_arrays(id_offsets, ids.astype(np.int32))


@kept_for_stage
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a ``read_tokenizer`` definition, cached per worker and stage."""
    return TextEncoder(json.loads(definition))


def _concat_lists(lists: pa.ListArray, offsets: Sequence[int]) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class _TokenTable:
    """Lookup table from token id to bytes, stored as a single buffer with per-id offsets."""

    def __init__(self, settings: dict[str, Any]):
        token_to_bytes = _to_bytes if settings["decoder"] else str.encode
        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in settings["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        ordered_tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        offsets = np.cumsum([0, *map(len, ordered_tokens)], dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(ordered_tokens))]
        self._tokens = pa.Array.from_buffers(pa.binary(), len(ordered_tokens), buffers)
        self._is_token = np.append(np.diff(offsets) > 0, False)
        self._separator = b"" if settings["decoder"] else b" "

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        is_known = self._is_token[ids.clip(-1, len(self._tokens))]
        end_offsets -= np.searchsorted(np.flatnonzero(~is_known), end_offsets)
        tokens = pa.ListArray.from_arrays(
            np.append(0, end_offsets), self._tokens.take(ids[is_known])
        )
        return [
            decoded(text)
            for text in pc.binary_join(tokens, self._separator).to_pylist()
        ]


@kept_for_stage
def _load_token_table(definition: str) -> _TokenTable:
    return _TokenTable(json.loads(definition))


def _to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_DECODER).encode("latin-1")
