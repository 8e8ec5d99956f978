"""Column expressions for decoding and tokenizing text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper- and lower-case ASCII letters, for case folding that leaves every other
# character alone.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(binary) -> Column:
    """Bytes to text; each maximal ill-formed UTF-8 subsequence becomes U+FFFD.

    Valid input decodes unchanged, null stays null, and nothing raises.
    """
    return F.make_valid_utf8(_col(binary).cast("string"))


def is_valid_utf8(binary) -> Column:
    """True when the bytes are well-formed UTF-8; null for null."""
    return F.is_valid_utf8(_col(binary).cast("string"))


def split_words(line) -> Column:
    """Tokens of a line, split on U+0020 only.

    Leading and inner empty tokens are kept and trailing ones dropped; an empty
    line gives one empty token, a line of spaces none, and null gives null (no
    rows once exploded). ``rtrim`` here removes U+0020 only.
    """
    line = _col(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(F.rtrim(line) == "", F.array().cast("array<string>"))
            .otherwise(F.split(F.rtrim(line), " ")))


def ascii_lower(text) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(_col(text), ASCII_UPPER, ASCII_LOWER)


def strip_ascii_space(text) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(text), f"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def header_host(headers) -> Column:
    """Value of the first header named ``host`` in any ASCII case, trimmed and
    lower-cased; null when there is none."""
    match = F.filter(_col(headers), lambda h: ascii_lower(h["name"]) == "host")
    return ascii_lower(strip_ascii_space(F.get(match, 0)["value"]))


def has_host_header(headers) -> Column:
    """Whether some header is named ``host`` in any ASCII case (false for null)."""
    return F.coalesce(
        F.exists(_col(headers), lambda h: ascii_lower(h["name"]) == "host"), F.lit(False))


def header_epoch_millis(headers) -> Column:
    """Epoch milliseconds from the first header named exactly ``timestamp``
    whose value is one or more ASCII digits; null when there is none or the
    digits do not fit a 64-bit integer."""
    match = F.filter(_col(headers),
                     lambda h: (h["name"] == "timestamp") & h["value"].rlike("^[0-9]+\\z"))
    return F.get(match, 0)["value"].try_cast("bigint")


def has_epoch_header(headers) -> Column:
    """Whether some header named exactly ``timestamp`` holds only ASCII digits."""
    return F.coalesce(
        F.exists(_col(headers),
                 lambda h: (h["name"] == "timestamp") & h["value"].rlike("^[0-9]+\\z")),
        F.lit(False))


def parse_topic_list(topics: str) -> list[str]:
    """Split a comma-separated topic list as typed: no trimming, no case
    folding, empty items dropped, repeats collapsed (first order kept)."""
    seen: dict[str, None] = {}
    for item in topics.split(","):
        if item:
            seen.setdefault(item, None)
    return list(seen)
