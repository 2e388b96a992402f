"""Text cleaners for post bodies, as native regular-expression chains.

The production cleaner (``clean_text``) masks links and mentions, marks hashtags, decodes four
HTML entities, deletes ASCII punctuation and Unicode decimal digits, and squeezes white space.
Each step is also exposed on its own.  Everything compiles to ``regexp_replace``/``replace``
calls, so the work stays inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space set of Python's str.isspace(): tab..carriage return, the four information
# separators U+001C..U+001F, space, NEL, no-break space, ogham space mark, the en quad..hair
# space block, line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.  Java's \s and (?U)\s both differ from it, so it is spelled out.
WS_CHARS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WS = "[" + WS_CHARS + "]"
NON_WS = "[^" + WS_CHARS + "]"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as four code ranges.
ASCII_PUNCT = r"!-/:-@\[-`{-~"
# The same set without '@' and '#'.
ASCII_PUNCT_BUT_AT_HASH = r"!\"$-/:-?\[-`{-~"

# HTML entities decoded by the production cleaner, in the order they are replaced.
ENTITIES = (("&quot;", ' " '), ("&amp;", " & "), ("&gt;", " > "), ("&lt;", " < "))


def mask_links(c: Column) -> Column:
    """Replace each white-space-free run holding ``http://`` or ``https://`` with ``LINK``.

    The look-behind anchors attempts at token starts, which keeps very long tokens linear.
    """
    return F.regexp_replace(c, f"(?<!{NON_WS}){NON_WS}*https?://{NON_WS}*", "LINK")


def mask_mentions(c: Column) -> Column:
    """Replace each ``@`` and the rest of its token with ``SCREENNAME``."""
    return F.regexp_replace(c, f"@{NON_WS}*", "SCREENNAME")


def mark_hashtags(c: Column) -> Column:
    """Replace every ``#`` with ``HASHTAG`` and a space; the tag word stays."""
    return F.replace(c, F.lit("#"), F.lit("HASHTAG "))


def decode_entities(c: Column) -> Column:
    """Decode ``&quot;``, ``&amp;``, ``&gt;`` and ``&lt;`` in that order, each padded by spaces."""
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def strip_punctuation_digits(c: Column) -> Column:
    """Delete the 32 ASCII punctuation marks and every Unicode decimal digit (category Nd).

    Deleting two character sets one after the other equals deleting their union, so one
    pass does both.
    """
    return F.regexp_replace(c, f"[{ASCII_PUNCT}\\p{{Nd}}]+", "")


def squeeze_whitespace(c: Column) -> Column:
    """Collapse every white-space run into one space and trim both ends."""
    return F.trim(F.regexp_replace(c, f"{WS}+", " "))


def clean_text(c: Column) -> Column:
    """Production cleaner: links, mentions, hashtags, entities, punctuation and digits, spaces.

    Letter case is kept.  A leading trim is not needed: the final squeeze removes any
    white space at either end and no step depends on it.
    """
    return squeeze_whitespace(
        strip_punctuation_digits(decode_entities(mark_hashtags(mask_mentions(mask_links(c)))))
    )


def clean_text_markup(c: Column) -> Column:
    """Experimental cleaner that emits ``<SCREENNAME/>`` and ``<HASHTAG/>`` tags.

    Punctuation other than ``@`` and ``#`` goes first, so links and entities are never seen
    as such.  A word holding ``@`` becomes ``<SCREENNAME/>``; in other words each ``#``
    becomes ``<HASHTAG/>`` and a space.
    """
    s = F.regexp_replace(c, f"[{ASCII_PUNCT_BUT_AT_HASH}\\p{{Nd}}]+", "")
    s = F.regexp_replace(s, f"{WS}+", " ")
    s = F.regexp_replace(s, "(?<![^ ])[^ @]*@[^ ]*", "<SCREENNAME/>")
    s = F.replace(s, F.lit("#"), F.lit("<HASHTAG/> "))
    return F.trim(s)


def contains_any(c: Column, terms: list[str]) -> Column:
    """True when the lower-cased text holds any of ``terms`` as a literal substring.

    One pattern holds all terms, so an expression behind ``c`` is evaluated once and not per term.
    """
    if not terms:
        return F.lit(False)
    quoted = ("\\Q" + t.replace("\\E", "\\E\\\\E\\Q") + "\\E" for t in terms)
    return F.rlike(F.lower(c), F.lit("|".join(quoted)))
