"""WordPiece pre-tokenization and subword splitting, which have no Spark SQL built-ins."""

import unicodedata
from collections.abc import Container

import regex

PAD, UNKNOWN, OPENING, CLOSING, MASK = MARKERS = (
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "[MASK]",
)
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100

# The Unicode blocks of CJK ideographs.
_IDEOGRAPHS = r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0002a6df\U0002a700-\U0002ceaf\U0002f800-\U0002fa1f"
_STANDALONE_CHARS = rf"\p{{P}}$+<=>^`|~{_IDEOGRAPHS}"

_MARKER = regex.compile("(" + "|".join(map(regex.escape, MARKERS)) + ")")
_ACCENT = regex.compile(r"\p{Mn}")
_INVISIBLE = regex.compile(r"[\p{Cf}\p{Cc}--\t\n\r]", regex.VERSION1)
_WORD = regex.compile(
    rf"[^{_STANDALONE_CHARS}\p{{White_Space}}]+|[{_STANDALONE_CHARS}]"
)


def split_words(text: str, cased: bool = False) -> list[str]:
    """Split text into words and symbols, preserving special tokens. Lowercase and strip accents unless `cased`."""
    words = []
    for part in _MARKER.split(text) if "[" in text else [text]:
        if part in MARKERS:
            words.append(part)
        elif part.isascii() and part.isprintable():
            words += _WORD.findall(part if cased else part.lower())
        else:
            normalized = (
                part
                if cased
                else _ACCENT.sub("", unicodedata.normalize("NFD", part.lower()))
            )
            words += _WORD.findall(_INVISIBLE.sub("", normalized))
    return words


def cut_word(word: str, vocabulary: Container[str]) -> list[str]:
    """Split a word into subwords by greedy longest-prefix match, or return a single [UNK] token if that fails."""
    if len(word) > MAX_WORD_LENGTH:
        return [UNKNOWN]
    subwords, remaining, prefix = [], word, ""
    while remaining:
        end = len(remaining)
        while end and prefix + remaining[:end] not in vocabulary:
            end -= 1
        if not end:
            return [UNKNOWN]
        subwords.append(prefix + remaining[:end])
        remaining = remaining[end:]
        prefix = CONTINUATION_PREFIX
    return subwords
