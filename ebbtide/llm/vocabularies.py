"""Tokenizer files, loaded where the job is submitted and serialized with its tasks."""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbtide.llm.arrays import bytes_of, is_whitespace
from ebbtide.llm.batches import kept_by_worker
from ebbtide.llm.word_memory import WordCache

# Latin, Greek and Cyrillic letters, with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-ҁ]+")
# Byte-level BPE maps printable bytes to themselves and all others to code points above U+00FF.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class JsonTokenizer:
    """Wrapper for a ``tokenizers`` tokenizer that encodes without adding special tokens.

    If ``match_special`` is set, special token strings in the input are encoded as those tokens,
    matching the library default. Otherwise they are treated as ordinary text.
    """

    definition: str = field(repr=False)
    match_special: bool = True

    @classmethod
    def load(cls, path: str | Path, match_special: bool = True) -> JsonTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"), match_special)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without truncation. Texts must not be null."""
        return _get_cached_encoder(self).encode(texts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each token in a byte-level vocabulary, indexed by token id."""
        definition = json.loads(self.definition)
        if (definition["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "only the tokens of a byte-level vocabulary have known bytes"
            )
        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)
        }
        entries = definition["model"]["vocab"].items()
        token_bytes = {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in entries
        }
        token_bytes |= {
            added["id"]: added["content"].encode()
            for added in definition["added_tokens"]
        }
        by_id = [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)
        ]
        return pa.array(by_id, pa.large_binary())


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether texts are split by the standard byte-level BPE regex without normalization."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        definition["normalizer"] is None
        and expected.items() <= pre_tokenizer.items()
        and not any(map(definition["model"].get, unsupported_options))
        and not any(
            added["lstrip"] or added["rstrip"] for added in definition["added_tokens"]
        )
        and all(
            re.search(r"[^\w ]", added["content"])
            for added in definition["added_tokens"]
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte-level BPE regex boundaries where both sides tokenize independently.

    These are between a visible ASCII character or Latin letter and following whitespace, between an
    ASCII letter and an ASCII non-letter, and after a single line feed.
    """
    is_space = is_whitespace(data)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    split_mask = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    )
    split_mask[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & is_space[2:]
    split_mask[1:] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return split_mask


class _Encoder:
    def __init__(self, source: JsonTokenizer) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(source.definition)
        tokenizer.encode_special_tokens = not source.match_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        use_word_cache = _uses_byte_level_pretokenizer(json.loads(source.definition))
        self._memory = WordCache(self._encode_words) if use_word_cache else None

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield packed ids per word. Plain words skip the pre-tokenizer, which won't split them."""
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            text = word.decode(errors="replace")
            if _PLAIN_WORD.fullmatch(text):
                ids = [
                    token.id
                    for token in tokenize(
                        charmap_decode(word, None, _BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            yield array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._memory is None:
            encode = self._tokenizer.encode
            ids = (
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            )
            return pa.array(ids, pa.list_(pa.int32()), size=len(texts))
        data, offsets = bytes_of(texts)
        split_mask = _find_safe_split_points(data)
        for added_token in self._added:
            for text_index in np.flatnonzero(pc.match_substring(texts, added_token)):
                split_mask[offsets[text_index] : offsets[text_index + 1]] = False
        return self._memory.encode(data, offsets, split_mask)


_get_cached_encoder = partial(kept_by_worker, _Encoder)
