"""Identifier detection in a single text: validated identifiers, used as seeds, and candidate tokens.

Every search runs in linear time in the text length, even on long runs of digits or letters.
"""

import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A token containing a digit or '@', or digit groups joined by common separators.
_CANDIDATE_CHAR = r"[\w@.+/-]"
_CANDIDATE = re.compile(
    rf"(?<!{_CANDIDATE_CHAR})(?:\(?[0-9]++\)?(?:[ ./-][0-9]++)++|(?={_CANDIDATE_CHAR}*?[0-9@])){_CANDIDATE_CHAR}*+"
)
_MIN_CANDIDATE_LENGTH = 6
# Matches from a digit or '@' up to whitespace that is not inside a number. Nearby identifiers share one region.
_SEARCH_REGION = re.compile(r"[0-9@]\S*+(?:(?:[^0-9@]{1,120}+|[ ().-]++)[0-9@]\S*+)*+")
# Any token, excluding leading and trailing punctuation.
_TOKEN = re.compile(r"\w(?:\S*\w)?")

_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_FIRST_TWO_WORDS = re.compile(r"[\W\d_]*+([^\W\d_]*+)" * 2)
_CONTEXT_CHARACTERS = 80


def find_valid_identifiers(text: str) -> Iterator[tuple[str, Span]]:
    """Yield the leftmost matches of each kind that pass validation. Matches of different kinds may overlap."""
    yield from (("email", span) for span in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def candidates(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield the spans of identifier-like tokens that do not overlap `known_spans`."""
    mask = _build_span_mask(text, known_spans)
    for match in _CANDIDATE.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip(".+/-"))
        if end - start >= _MIN_CANDIDATE_LENGTH and 1 not in mask[start:end]:
            yield start, end


def find_seeds_and_candidates(text: str) -> Iterator[tuple[str | None, Span]]:
    """Yield `(kind, span)` for valid identifiers and `(None, span)` for candidates.

    Both always contain a digit or '@', so only the regions around those characters are searched.
    """
    for offset, region in _find_search_regions(text):
        seeds = list(find_valid_identifiers(region))
        candidate_matches = [
            (None, span) for span in candidates(region, [span for _, span in seeds])
        ]
        for kind, (start, end) in seeds + candidate_matches:
            yield kind, (offset + start, offset + end)


def find_plain_tokens(
    text: str, adjacent_words: set[str] | None = None
) -> Iterator[Span]:
    """Yield the spans of tokens that overlap neither a valid identifier nor a candidate.

    If `adjacent_words` is given, skip tokens that are definitely not next to any of those words.
    """
    mask = _build_span_mask(text, [span for _, span in find_seeds_and_candidates(text)])
    spans = (
        map(re.Match.span, _TOKEN.finditer(text))
        if adjacent_words is None
        else _find_adjacent_tokens(text, adjacent_words)
    )
    return ((start, end) for start, end in spans if 1 not in mask[start:end])


def context_words(text: str) -> set[str]:
    return set(_CONTEXT_WORD.findall(text.lower()))


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the lexical patterns around a span within its line, such as 'call me _' and 'me _ today'."""
    start, end = span
    before = (
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2].lower()
    )
    after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0].lower()
    reversed_match, (right, far_right) = (
        _FIRST_TWO_WORDS.match(before[::-1]),
        _FIRST_TWO_WORDS.match(after).groups(),
    )
    left = reversed_match[1][::-1]
    far_left = reversed_match[2][::-1]
    ngrams = (
        (left, "_"),
        (far_left, left, "_"),
        (left, "_", right),
        ("_", right, far_right),
    )
    return [" ".join(words) for words in ngrams if all(words)]


def adjacent_word(pattern: str) -> str:
    """Return the word before the pattern's '_' placeholder, or the word after it if none precedes it."""
    before, _, after = pattern.partition("_")
    return before.split()[-1] if before else after.split()[0]


def build_context_regex(patterns: Iterable[str]) -> str:
    """Build a prefilter regex that, ignoring case, matches every line with a token in one of `patterns`.

    False positives are possible. The regex also matches 'İ', the only letter whose lowercase form
    case-insensitive matching does not handle.
    """
    alternatives = (
        pattern.strip("_").lstrip().replace("_", r"\S+").replace(" ", "[^a-z]+")
        for pattern in patterns
    )
    return "|".join([*sorted(alternatives), "İ"])


def _find_adjacent_tokens(text: str, words: set[str]) -> Iterator[Span]:
    """Yield all token spans except those between two nearby words that are both absent from `words`."""

    def iter_tokens() -> Iterator[tuple[Span, bool]]:
        for match in _TOKEN.finditer(text):
            token = match[0]
            word = token.lower()
            # Lowercasing 'Σ' depends on the surrounding characters.
            yield match.span(), word.isalpha() and word not in words and "Σ" not in token

    padding = [((0, 0), False)]
    for (prev_token, (span, _)), (_, next_token) in pairwise(
        pairwise(chain(padding, iter_tokens(), padding))
    ):
        ((start, _), prev_is_unrelated), ((_, end), next_is_unrelated) = (
            prev_token,
            next_token,
        )
        if not (
            prev_is_unrelated
            and next_is_unrelated
            and end - start <= _CONTEXT_CHARACTERS
        ):
            yield span


def _find_search_regions(text: str) -> Iterator[tuple[int, str]]:
    """Yield the offset and text of each `_SEARCH_REGION` match, extended back to the preceding space."""
    end = 0
    for match in _SEARCH_REGION.finditer(text):
        start = max(text.rfind(" ", end, match.start()), end)
        end = match.end()
        yield start, text[start:end]


def _build_span_mask(text: str, spans: list[Span]) -> bytearray:
    mask = bytearray(len(text))
    for start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _find_emails(text: str) -> Iterator[Span]:
    """Yield the span of each '@domain' and its local part, which cannot overlap the previous address."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        if start < match.start():
            yield start, match.end()
        min_start = match.end() if start < match.start() else match.start()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether `value` has 13 to 19 digits and passes the Luhn check."""
    number = value.replace(" ", "").replace("-", "")
    if not 13 <= len(number) <= 19:
        return False
    digits = [int(character) for character in reversed(number)]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return checksum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15
