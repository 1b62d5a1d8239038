"""Column expressions for text: tokenizing, UTF-8 decoding and line checks.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The display prefix put in front of a message key.
KEY_LABEL_PREFIX = "KEY====>"
# What a missing key reads as after the prefix.
NULL_KEY_TEXT = "null"
# Code point that replaces each maximal invalid UTF-8 byte subsequence.
REPLACEMENT_CHAR = "\ufffd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: str | Column) -> Column:
    """Tokens of a line, cut at every single space (U+0020).

    Leading and inner empty tokens are kept and trailing ones dropped, so an
    empty line gives one empty token and a line of spaces gives none. Tabs,
    carriage returns and other white space stay inside tokens. A NULL line
    gives NULL, which ``explode`` turns into no rows.

    ``rtrim`` strips only U+0020, which removes exactly the trailing empties.
    """
    line = _col(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(F.rtrim(line) == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(line), " "))
    )


def decode_utf8(data: str | Column) -> Column:
    """Binary to text, each maximal invalid UTF-8 subsequence becoming U+FFFD.

    NULL stays NULL and empty bytes give ''.
    """
    return F.make_valid_utf8(_col(data).cast("string"))


def is_valid_utf8(data: str | Column) -> Column:
    """True when non-NULL bytes are well-formed UTF-8; NULL for NULL."""
    return F.is_valid_utf8(_col(data).cast("string"))


def key_label(key: str | Column) -> Column:
    """Display label of a message key: the prefix, then the decoded key or 'null'."""
    return F.concat(F.lit(KEY_LABEL_PREFIX), F.coalesce(decode_utf8(key), F.lit(NULL_KEY_TEXT)))


def count_char(text: str | Column, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``text``."""
    text = _col(text)
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit("")))
