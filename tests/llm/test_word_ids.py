"""Ids found word by word against those of the tokenizer for the whole text."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from nightledger.llm import token_files

# Made up for the test: letters that change when normalised or lower-cased, marks, controls.
TEXTS = [
    "",
    " ",
    "a  b\n\n\tc \r\n d\re \x0b \x00",
    "Plain words, with commas; and A STOP. it's 'so' rock'n'roll's, x1. 12,5. ..., !?",
    "Ça va? J̌ ÉTÉ Ñandú straße ẞ İstanbul ΣΑΣ σας Σ. ǅ ʰa µ ª º",
    "½! Ⅷ. ①: ä. ̈a ﬁn x y z　w 中文。 中文. 😀. 👩‍💻",
    "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>. <|startoftext|>,",
]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("room", [token_files.CACHED_CHARACTERS, 0])
def test_words_give_the_ids_of_the_whole_text(definition, monkeypatch, room):
    monkeypatch.setattr(token_files, "CACHED_CHARACTERS", room)
    tokenizer = Tokenizer.from_str(definition)
    words = token_files.WordIds(definition, "<u2")
    for text in TEXTS + TEXTS[::-1]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u2").tolist() == expected, text
