"""Tests that word-by-word encoding matches full-text tokenization. All texts are synthetic."""

from __future__ import annotations

from itertools import chain, product

import numpy as np
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from scoreloom.llm.corpus import resolve_tokenizer_path
from scoreloom.llm.tokens import TextEncoder

FRAGMENTS = [
    "end",
    "End",
    "J",
    "̌",
    "é",
    "Σ",
    "'s",
    "4",
    ".",
    ",",
    "?",
    " ",
    "\n",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]

TOKENIZER_MUTATIONS = {
    "none": lambda tokenizer: None,
    "keeps case": lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
    "keeps marks": lambda tokenizer: setattr(
        tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
    ),
    "added words": lambda tokenizer: tokenizer.add_special_tokens(["nd.", "En"]),
}


@pytest.mark.parametrize("change", TOKENIZER_MUTATIONS)
def test_per_word_encoding_matches_full_text_tokenization(change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    TOKENIZER_MUTATIONS[change](tokenizer)
    encoder = TextEncoder(tokenizer.to_str())
    combined_texts = list(map("".join, product(FRAGMENTS, repeat=3)))
    for texts in ([""], [" "], ["."], ["end"], combined_texts[::2], combined_texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        tokens = encoder.encode(texts)
        assert tokens.ids.tolist() == list(chain(*expected))
        assert np.diff(tokens.offsets).tolist() == list(map(len, expected))


def test_caches_word_once_regardless_of_case_and_trailing_punctuation():
    encoder = TextEncoder(Tokenizer.from_file(resolve_tokenizer_path()).to_str())
    tokens = encoder.encode(["End, end END end. End.", "end, End"])
    assert sorted(encoder._known_words.to_pylist()) == [",", ".", "end"]
    assert tokens.sentence_ends.tolist() == [6, 8]
