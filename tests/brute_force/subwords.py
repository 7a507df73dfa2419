"""Character-by-character reference implementation of uncased WordPiece tokenization."""

import re
import string
import unicodedata
from functools import cache

from tests.helpers import read_rows


@cache
def vocabulary(tables_dir):
    return {
        row["token"]: row["token_id"] for row in read_rows(tables_dir, "subword_vocab")
    }


@cache
def examples(tables_dir):
    """Return the `training_texts` rows with the model input `text` and its `tokens` added."""
    rows = read_rows(tables_dir, "training_texts")
    texts = ["nan" if row["input_text"] is None else row["input_text"] for row in rows]
    return [
        row | {"text": text, "tokens": tokens(tables_dir, text)}
        for row, text in zip(rows, texts)
    ]


def tokens(tables_dir, text):
    subwords = []
    for index, part in enumerate(re.split(r"(\[(?:PAD|UNK|CLS|SEP|MASK)\])", text)):
        normalized = (
            part
            if index % 2
            else "".join(
                map(
                    _pad_punctuation_and_cjk, unicodedata.normalize("NFD", part.lower())
                )
            )
        )
        subwords += [
            subword
            for word in normalized.split()
            for subword in _split_into_subwords(tables_dir, word)
        ]
    return ["[CLS]", *subwords, "[SEP]"]


def _pad_punctuation_and_cjk(character):
    category = unicodedata.category(character)
    if category in ("Mn", "Cc", "Cf") and character not in "\t\n\r":
        return ""
    is_ideograph = re.match("CJK .* IDEOGRAPH", unicodedata.name(character, ""))
    return (
        f" {character} "
        if category[0] == "P" or character in string.punctuation or is_ideograph
        else character
    )


@cache
def _split_into_subwords(tables_dir, word):
    subwords, start = [], 0
    while start < len(word):
        prefix = "##" if start else ""
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocabulary(tables_dir)
        ]
        if not match_ends or len(word) > 100:
            return ["[UNK]"]
        subwords.append(prefix + word[start : match_ends[-1]])
        start = match_ends[-1]
    return subwords
