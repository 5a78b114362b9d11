"""Encode text to token ids and back, using a byte-level BPE vocabulary in ``tokenizer.json`` format.

The ids match those of the ``tokenizers`` library without added special tokens, truncation or
padding. That library is used only for normalisation and pre-tokenization, so that the Unicode tables
match the ones the vocabulary was trained with. ``BacktrackingEncoder`` handles merges, and decoding
uses an offset table. Both directions work row by row and need no shuffle.
"""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matweave.llm.backtracking import BacktrackingEncoder
from matweave.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    flat,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sliced_udf,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Packed ids are little-endian unsigned 32-bit integers, the format that training data loaders memory-map.
_PACKED = np.dtype("<u4")
_pack = partial(int.to_bytes, length=4, byteorder="little")
# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Merges treat an end-of-word character as a distinct symbol, so its code point is shifted by this offset.
_WORD_END_SHIFT = 0x200
# Whitespace after a visible ASCII character always starts a new word, regardless of context.
_BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?=\s)")
_CLAUSE_ENDS = b".,;:!?"
_REMEMBERED_PIECES = 690_000
_LONGEST_REMEMBERED = 64


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> Path:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def _build_char_to_byte_map() -> dict[str, int]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _mark_word_end(text: str) -> str:
    return text[:-1] + chr(ord(text[-1]) + _WORD_END_SHIFT)


def _load_tokenizer_config(path: str | Path) -> dict:
    """Load a tokenizer config, rejecting options for which this implementation would produce different ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    model_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    token_options = "single_word", "lstrip", "rstrip", "normalized"
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, model_options))
        and (last_step.get("type"), last_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        and not any(
            re.search(r"\s|[.,;:!?]$|^[A-Za-z]+$", token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return config


class _Memo(dict):
    """Bounded cache of packed token ids for short, recently seen pieces of text."""

    def __init__(self, encode_fn: Callable[[bytes, "_Memo"], bytes]):
        self._encode = encode_fn

    def __missing__(self, piece: bytes) -> bytes:
        ids = self._encode(piece, self)
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


class _TokenizerRules:
    """A vocabulary's rules for splitting text into ``pieces`` on whitespace and encoding each as packed ids."""

    def __init__(self, path: str | Path):
        config = _load_tokenizer_config(path)
        model = config["model"]
        tokenizer = Tokenizer.from_file(str(path))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.pieces = (
            _BEFORE_SPACE.split if self._splitter.pre_tokenize_str(" ") else bytes.split
        )
        probe_words = self._words("aBc,")
        if probe_words not in (["abc", ","], ["aBc", ","]):
            raise ValueError(f"{path} does not split texts into runs of letters")
        self._lowers = probe_words[0].islower()
        self._special_ids = {
            token["content"]: _pack(token["id"]) for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._suffix = model["end_of_word_suffix"]
        tokens = alphabet = list(_build_char_to_byte_map())
        if self._suffix:
            tokens = tokens + [char + self._suffix for char in tokens]
            alphabet = alphabet + [_mark_word_end(char) for char in alphabet]
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = tokens + [left + right for left, right in merge_pairs]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens):
            raise ValueError(f"{path} makes a token by more than one merge")
        self._merger = BacktrackingEncoder(
            alphabet, [(ranks[left], ranks[right]) for left, right in merge_pairs]
        )
        self._id_of_rank = [_pack(model["vocab"][token]) for token in tokens]

    def _words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _merged(self, word: str) -> bytes:
        ranks = self._merger.encode(_mark_word_end(word) if self._suffix else word)
        return b"".join(map(self._id_of_rank.__getitem__, ranks))

    def encode(self, piece: bytes, cache: _Memo) -> bytes:
        """Encode one piece as packed ids.

        ASCII words skip the Unicode tables, and their cached ids are reused for variants with
        trailing punctuation or, in a lowercasing vocabulary, different case.
        """
        if piece.isalpha():
            return (
                cache[piece.lower()]
                if self._lowers and not piece.islower()
                else self._merged(piece.decode())
            )
        if (word := piece.rstrip(_CLAUSE_ENDS)) != piece and word[-1:].isalpha():
            return cache[word] + cache[piece[len(word) :]]
        ids = []
        for part in self._specials.split(piece.decode(errors="replace")):
            ids += (
                [self._special_ids[part]]
                if part in self._special_ids
                else map(self._merged, self._words(part))
            )
        return b"".join(ids)


class Encoder:
    """Encodes text as token ids. Repeated pieces are served from a cache that is released with the encoder."""

    def __init__(self, path: str | Path):
        rules = _TokenizerRules(path)
        self._pieces = rules.pieces
        self._memo = _Memo(rules.encode)

    def packed(self, texts: pa.Array) -> pa.Array:
        encoded = (
            b"".join(map(self._memo.__getitem__, self._pieces(text)))
            for text in to_utf8_bytes(texts)
        )
        return pa.array(encoded, pa.binary(), size=len(texts))

    def listed(self, texts: pa.Array) -> pa.Array:
        return _unpack_token_ids(self.packed(texts))

    def counted(self, texts: pa.Array) -> pa.Array:
        return pc.divide(
            pc.binary_length(self.packed(texts)).cast(pa.int64()), _PACKED.itemsize
        )


def _unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
    rows = to_utf8_bytes(packed_ids)
    ids = np.frombuffer(b"".join(rows), _PACKED).astype(np.int32)
    return to_list_array(ids, [len(row) // _PACKED.itemsize for row in rows])


class Decoder:
    """Decodes token ids to text. Tokens share one byte buffer, where token i spans offset i to offset i + 1."""

    def __init__(self, path: str | Path):
        config = _load_tokenizer_config(path)
        token_to_id = config["model"]["vocab"] | {
            t["content"]: t["id"] for t in config["added_tokens"]
        }
        # If no decoder is configured, the output is the raw token strings joined by spaces.
        byte_map = _build_char_to_byte_map() if config["decoder"] else {}
        self._separator = b"" if byte_map else b" "
        tokens = [b""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            tokens[token_id] = (
                bytes(map(byte_map.get, token))
                if byte_map.keys() >= set(token)
                else token.encode()
            )
        self._offsets = lengths_to_offsets([len(token) for token in tokens]).astype(
            np.int32
        )
        self._buffer = b"".join(tokens)

    def texts(self, rows: pa.Array) -> pa.Array:
        ids, lengths = flat(
            rows if pa.types.is_nested(rows.type) else _unpack_token_ids(rows)
        )
        vocab_size = len(self._offsets) - 1
        valid = (ids >= 0) & (ids < vocab_size)
        if not valid.all():
            ids = ids[valid].astype(np.int32)
            lengths = np.bincount(
                lengths_to_parent_indices(lengths)[valid], minlength=len(rows)
            )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._buffer)]
        tokens = pa.Array.from_buffers(pa.binary(), vocab_size, buffers).take(ids)
        joined = pc.binary_join(to_list_array(tokens, lengths), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in to_utf8_bytes(joined)],
            pa.string(),
        )


def encode(docs: DataFrame, vocab_path: str | Path, packed: bool = False) -> DataFrame:
    """Tokenize each row's full ``text`` into ``token_ids``, which is empty for null or empty text.

    The ids are an array or, with ``packed``, a binary of little-endian unsigned 32-bit integers.
    Special token strings in the text are encoded as those tokens. All rows, including duplicates,
    and all columns are preserved, except that an existing ``token_ids`` column is replaced.
    """
    encoder = Encoder(vocab_path)
    encode_udf = (
        sliced_udf(encoder.packed, "binary")
        if packed
        else sliced_udf(encoder.listed, "array<int>")
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(encoded_df: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids`` (array or packed), keeping special tokens.

    Null input decodes to an empty string, null or out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    return encoded_df.withColumn(
        "decoded", sliced_udf(Decoder(vocab_path).texts, "string")("token_ids")
    )


def round_trip(docs: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Apply a packed ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encoder = Encoder(vocab_path)
    decoder = Decoder(vocab_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.packed(texts)
        return pa.StructArray.from_arrays([ids, decoder.texts(ids)], ["ids", "decoded"])

    result_df = docs.withColumn(
        "token_ids", sliced_udf(encode_and_decode, "ids binary, decoded string")("text")
    )
    return result_df.withColumns(
        {"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.decoded")}
    )


def token_count(text: Column | str, vocab_path: str | Path) -> Column:
    """Count the tokens that ``encode`` produces for a text. The ids never leave the Python worker."""
    return sliced_udf(Encoder(vocab_path).counted, "bigint")(text)
