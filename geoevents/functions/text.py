"""Text expressions: HTML entities, newlines, handles, lengthening, hashtags, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoevents.functions.entities import decode_references

# The five references the feed escapes routinely, decoded by plain replaces.
# ``&amp;`` goes last so that "&amp;lt;" yields "&lt;" in a single pass.
SIMPLE_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]

# An ampersand that may start any other reference (named, numeric, or a
# legacy name without ';').  Only texts matching it need the full decoder.
OTHER_REFERENCE = r"&(?!(amp|lt|gt|quot|#39);)[^\t\n\f <&;]"


def html_unescape(col: Column) -> Column:
    """Decode HTML character references in one pass, as the HTML5 rules do.

    Texts with only the five routine references take plain replaces; the rare
    text with any other is split at its references, which are looked up.
    """
    simple = col
    for entity, char in SIMPLE_ENTITIES:
        simple = F.replace(simple, F.lit(entity), F.lit(char))
    needs_full = F.coalesce(col.rlike(OTHER_REFERENCE), F.lit(False))
    return F.when(needs_full, decode_references(col)).otherwise(simple)


def flatten_newlines(col: Column) -> Column:
    """Each carriage return and line feed becomes one space; nothing is trimmed."""
    return F.regexp_replace(col, r"[\r\n]", " ")


# A handle: '@' not preceded by a letter, digit or one of _!@#$%&*, and up to
# fifteen word characters that are not themselves followed by another '@'.
HANDLE = (r"(?<![A-Za-z0-9_!@#$%&*])@(?:[A-Za-z0-9_]{15}(?!@)"
          r"|[A-Za-z0-9_]{1,14}(?![A-Za-z0-9_]*@))")


def strip_handles(col: Column) -> Column:
    """Replace each @handle by one space; e-mail addresses survive."""
    return F.regexp_replace(col, HANDLE, " ")


def reduce_lengthening(col: Column) -> Column:
    """Cut every run of four or more identical characters to three."""
    return F.regexp_replace(col, r"(?s)(.)\1{3,}", "$1$1$1")


def clean_social_text(col: Column) -> Column:
    return reduce_lengthening(strip_handles(col))


# '#' at the start or after a character that is not a letter, digit, '_' or
# '&', followed by a maximal run of letters, digits or '_'.
HASHTAG = r"(?<![\p{L}\p{Nd}_&])#[\p{L}\p{Nd}_]+"


def hashtags(col: Column) -> Column:
    """Hashtags of a text in order of appearance, '#' included, case kept."""
    return F.regexp_extract_all(col, F.lit(HASHTAG), 0)


def whitespace_tokens(col: Column) -> Column:
    """Split at runs of whitespace, dropping empty tokens."""
    return F.filter(F.split(col, r"\s+"), lambda t: t != "")


# Social-media tokens, the first that fits at each place: addresses; tags and
# handles; words and numbers with single joining marks inside (don't, 8:30,
# 8/10, 3.5); faces drawn with eyes, an optional nose and a mouth, standing free
# of letters and digits; hearts; and runs of one repeated symbol.
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}_]"
SOCIAL_TOKEN = "|".join([
    r"(?:https?://|www\.)\S+",
    rf"[#@]{LETTER_OR_DIGIT}+",
    rf"\p{{Nd}}+(?:[.,:/]\p{{Nd}}+)+",
    rf"{LETTER_OR_DIGIT}+(?:['’-]{LETTER_OR_DIGIT}+)*",
    rf"[:;=][-^]?[()\[\]|/DPp](?!{LETTER_OR_DIGIT})",
    r"<3",
    r"([^\s\p{L}\p{Nd}_])\1*",
])


def social_tokens(col: Column) -> Column:
    """Tokens that keep case, hashtags, URLs, emoticons and contractions."""
    return F.regexp_extract_all(col, F.lit(SOCIAL_TOKEN), 0)
