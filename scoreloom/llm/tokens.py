"""Turning texts into token ids, and finding where their sentences end."""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from itertools import batched, chain, product
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from scoreloom.llm.arrays import EncodedWords, lengths_to_offsets

# A full stop, question or exclamation mark, and any closing quotes or brackets.
SENTENCE_END_PATTERN = "[.!?…。！？][\"'”’»)\\]]*"

MAX_CACHE_BYTES = 2**26
_WORD_BATCH_SIZE = 256
_WHITESPACE_PROBE = " One  two,\nthree's\t4 5.\r\nÉnd a\x0bb\x0cc "
_TRAILING_PUNCTUATION = ".,;:!?"

# No word holds a line break, so as a token of its own it parts the words that are encoded in one call.
_SEPARATOR = "\n"


@dataclass(frozen=True)
class TokenBatch:
    """The ids of some texts, end to end, with each text's offset and the offsets at which sentences end."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class TextEncoder:
    """A tokenizer of the ``tokenizers`` library, applied without special tokens, truncation or padding.

    One that drops white space gives a word the same ids wherever it stands. Each distinct word is then encoded
    once, and words are remembered up to ``MAX_REMEMBERED_BYTES``, which saves most of the time. If it also parts a
    word from its closing mark, "end", "end," and "end." count as one word. If it does nothing to a word of ASCII
    letters but lower its case, such words go straight to its model.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._drops_white_space = self._ids(_WHITESPACE_PROBE) == list(
            chain(*map(self._ids, _WHITESPACE_PROBE.split()))
        )
        self._loose_marks = "".join(filter(self._stands_alone, _TRAILING_PUNCTUATION))
        self._model_alone = (
            Tokenizer(self._tokenizer.model) if self._only_lowers_letters() else None
        )
        if self._drops_white_space:
            for tokenizer in filter(None, (self._tokenizer, self._model_alone)):
                tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(self, texts: list[str]) -> TokenBatch:
        """The tokens of whole texts."""
        # A task has one core, on which the library's thread pool would only add work.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            self._encode_words(texts)
            if self._drops_white_space
            else self._encode_texts(texts)
        )

    def _encode_words(self, texts: list[str]) -> TokenBatch:
        words = EncodedWords.of(pa.array(texts, pa.string()))
        parts = _split_trailing_punctuation(
            words.distinct, self._loose_marks, lower=self._model_alone is not None
        )
        by_part = self._recall_or_learn(parts.distinct)
        form_ids, part_offsets = parts.expand(
            by_part.flatten().to_numpy(), lengths_to_offsets(by_part.value_lengths())
        )
        ids, word_offsets = words.expand(form_ids, part_offsets[parts.offsets])
        return TokenBatch(
            ids,
            word_offsets[words.offsets],
            word_offsets[1:][words.matching(f"{SENTENCE_END_PATTERN}$")],
        )

    def _recall_or_learn(self, forms: pa.Array) -> pa.ListArray:
        """The ids of each of some distinct words."""
        places = pc.index_in(self._known_words, forms).fill_null(-1).to_numpy()
        rows = np.full(len(forms), -1)
        rows[places[places >= 0]] = np.flatnonzero(places >= 0)
        plain = pc.ascii_is_alpha(forms).to_numpy(zero_copy_only=False) & (
            self._model_alone is not None
        )
        words = [self._known_words]
        ids = [self._known_ids]
        for new, tokenizer in (
            ((rows < 0) & plain, self._model_alone),
            ((rows < 0) & ~plain, self._tokenizer),
        ):
            if new.any():
                rows[new] = sum(map(len, words)) + np.arange(new.sum())
                words.append(forms.filter(new))
                ids.append(_ids_of_words(tokenizer, words[-1]))

        words = pa.concat_arrays(words)
        ids = pa.concat_arrays(ids)
        if words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._known_words, self._known_ids = words, ids
        return ids.take(rows)

    def _encode_texts(self, texts: list[str]) -> TokenBatch:
        ids, offsets, sentence_ends = array("I"), [0], []
        for text in texts:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            stops = [
                match.end()
                for match in re.finditer(rf"{SENTENCE_END_PATTERN}(?!\S)", text)
            ]
            sentence_ends.append(
                len(ids)
                + np.searchsorted([end for _, end in encoding.offsets], stops, "right")
            )
            ids.extend(encoding.ids)
            offsets.append(len(ids))
        return TokenBatch(
            np.array(ids, np.uint32), np.array(offsets), np.concatenate(sentence_ends)
        )

    def _stands_alone(self, mark: str) -> bool:
        """Whether the model gets the same pieces with and without a space between a small letter and this mark."""
        if any(mark in token for token in self._added_tokens()):
            return False
        words = map(
            "".join, product(("", "Wor", "it'", "4", f"a{mark}"), ascii_lowercase)
        )
        return all(
            self._pieces(word + mark) == self._pieces(word) + self._pieces(mark)
            for word in words
        )

    def _only_lowers_letters(self) -> bool:
        """Whether the model gets a word of ASCII letters in one piece, in lower case."""
        if any(map(str.isalpha, self._added_tokens())):
            return False
        return all(
            self._pieces(word) == [word.lower()]
            for word in (*ascii_letters, ascii_letters * 100)
        )

    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normal = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normal]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(normal)]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _ids_of_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    texts = (
        _SEPARATOR.join([*some, ""])
        for some in batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE)
    )
    encoded = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    parted = np.fromiter(chain.from_iterable(encoded), np.uint32)
    ends = np.flatnonzero(parted == tokenizer.token_to_id(_SEPARATOR))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.diff(ends, prepend=-1) - 1), np.delete(parted, ends)
    )


def _split_trailing_punctuation(
    forms: pa.Array, marks: str, lower: bool
) -> EncodedWords:
    """Each form as a text of one word, or of two if it ends in a small ASCII letter and one of the marks.

    With ``lower``, words of ASCII letters alone are put in lower case.
    """
    starts = lengths_to_offsets(pc.binary_length(forms))
    spelled = pc.binary_join(pa.ListArray.from_arrays([0, len(forms)], forms), "")[
        0
    ].as_buffer()
    letters = np.frombuffer(spelled, np.uint8)
    parted = np.diff(starts) > 1
    last = starts[1:][parted] - 1
    parted[parted] = np.isin(letters[last], [*marks.encode()]) & np.isin(
        letters[last - 1], [*ascii_lowercase.encode()]
    )
    edges = np.insert(
        starts, np.flatnonzero(parted) + 1, starts[1:][parted] - 1
    ).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), spelled)
    if lower:
        parts = pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)
    encoded = parts.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(1 + parted)
    )
