"""Unicode whitespace handling and domain name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE))


def strip_leading_w_and_dots(domain: Column) -> Column:
    """Lowercase a domain name and strip all leading 'w' and '.' characters, as in rendered record texts.

    This also truncates names such as 'wiki.example', but is kept for compatibility with trained models.
    """
    return F.ltrim(F.lower(domain), F.lit("w."))


def strip_www_prefix(domain: Column) -> Column:
    """Lowercase a domain name and strip one leading 'www.' label."""
    return F.regexp_replace(F.lower(domain), r"\Awww\.", "")
