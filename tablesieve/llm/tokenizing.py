"""Encode texts as token ids, without truncation, using a ``tokenizers`` vocabulary file."""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablesieve.llm.arrays import flatten_bytes, flatten_lists

# Limits for each Python worker's word cache. Words beyond either limit are re-encoded on every lookup.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 40

# Latin, Greek and Cyrillic letters, and the most common trailing punctuation.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Encodes texts without adding special tokens. Nulls are treated as empty strings.

    Set ``by_word`` for a tokenizer that drops whitespace and never forms a token across it. Each distinct
    word is then encoded once, which gives the same ids many times faster.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordTokenCache(self._tokenizer) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets into them."""
        if self._words is None:
            encoded = [
                _encode(self._tokenizer, text or "") for text in texts.to_pylist()
            ]
            id_bytes, offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
            return id_bytes.view(np.uint32), offsets // 4
        words, word_offsets = flatten_lists(pc.ascii_split_whitespace(texts))
        dict_array = words.dictionary_encode()
        encoded = list(
            map(
                self._words.__getitem__,
                dict_array.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        id_bytes, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return id_bytes.view(np.uint32), offsets[word_offsets] // 4


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return a cached encoder, shared by all tasks on a Python worker."""
    return TextEncoder(definition, by_word)


class _WordTokenCache(dict[str, bytes]):
    """Lazy cache that maps words to their token ids, packed as bytes.

    The library spends most of its time on normalisation and pre-tokenisation. Each letter's normalised form
    and the punctuation that gets split off are precomputed, so words made up of only those characters skip
    both steps and go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        probe = " Two  words,\tand\na line. "
        if not self._encodes_as(probe, *probe.split()):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )

        # Exclude the first character of each added token, so no added token can start in a fast-path word.
        reserved = {
            token.content[0].lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        }
        self._spellings = {
            ord(letter): normalized
            for letter in _LETTERS
            if letter.lower() not in reserved and (normalized := self._spelling(letter))
        }
        punctuation = [
            char
            for char in _PUNCTUATION
            if char not in reserved and self._encodes_as(f"word{char}", "word", char)
        ]
        self._mark_ids = {char: _encode(tokenizer, char) for char in punctuation}
        self._is_plain = re.compile(
            f"[{''.join(map(chr, self._spellings))} ]+"
        ).fullmatch

    def __missing__(self, word: str) -> bytes:
        punctuation_ids = self._mark_ids.get(word[-1:], b"")
        stripped_word = word[:-1] if punctuation_ids else word
        if not self._is_plain(stripped_word):
            ids = _encode(self._tokenizer, word)
        elif punctuation_ids:
            ids = self[stripped_word] + punctuation_ids
        else:
            ids = array(
                "I",
                [token.id for token in self._tokenize(word.translate(self._spellings))],
            ).tobytes()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _encodes_as(self, text: str, *parts: str) -> bool:
        return _encode(self._tokenizer, text) == b"".join(
            _encode(self._tokenizer, part) for part in parts
        )

    def _spelling(self, letter: str) -> str | None:
        """Return a letter's normalised form if it is context-independent and does not split words, else None."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return None
        standalone, in_word = (
            [
                token
                for token, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text) if normalizer else text
                )
            ]
            for text in (letter, f"a{letter}{letter}a")
        )
        return (
            standalone[0]
            if len(standalone) == 1 and in_word == [f"a{standalone[0] * 2}a"]
            else None
        )


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
