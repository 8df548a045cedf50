"""Line splitting and tokenization. Null text always produces an empty array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, lower, regexp_extract_all, rlike

Tokenizer = Callable[[Column | str], Column]

_WORD_PATTERN = r"\w+"
_UNICODE_WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Matches the empty token that splitting produces for an empty line or before a leading separator.
_LEADING_EMPTY_TOKEN_PATTERN = r"\A(?=\z|\W++\w)"
_LINE_PATTERN = r"(?:\A\x{FEFF})?+(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of `pattern`, in order."""
    return coalesce(regexp_extract_all(text, lit(pattern), group), array())


def split_tokens(line: Column | str) -> Column:
    """Tokenize a line for training by lowercasing it and splitting on [^a-z0-9_]+.

    Trailing empty tokens are dropped and a leading one is kept, so " lead" gives ["", "lead"],
    "..." gives [] and an empty line gives [""]. Empty tokens occupy positions like any other token.
    """
    return extract_matches(
        lower(line), f"{_WORD_PATTERN}|{_LEADING_EMPTY_TOKEN_PATTERN}"
    )


def words(text: Column | str) -> Column:
    """Extract runs of [a-z0-9_] from the lowercased text. Accents and apostrophes split words."""
    return extract_matches(lower(text), _WORD_PATTERN)


def unicode_words(text: Column | str) -> Column:
    """Extract runs of Unicode letters, numbers and underscores from the lowercased text."""
    return extract_matches(lower(text), _UNICODE_WORD_PATTERN)


def lines(content: Column | str) -> Column:
    """Split file content on LF, CRLF or CR, stripping any leading byte-order mark.

    The last line needs no terminator, and a trailing terminator does not add an empty line.
    """
    return extract_matches(content, _LINE_PATTERN, group=1)


def is_hidden(file_name: Column | str) -> Column:
    """Check whether a file name starts with an underscore or a dot. Readers skip such files."""
    return rlike(file_name, lit(r"\A[_.]"))
