"""Text column expressions, all JVM-side (no Python UDFs).

Patterns use Java regular-expression syntax, as Spark evaluates them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are not Unicode white space
# (tabs and the no-break space included).
TOKEN_PATTERN = r"[^\p{IsWhite_Space}]+"

# A term candidate is a maximal run of Unicode letters.
LETTER_RUN_PATTERN = r"\p{L}+"

# Characters the mail cleaner deletes: line feed, angle and square brackets.
MAIL_DELETE_CHARS = "\n<>[]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text) -> Column:
    """Whitespace tokens of ``text`` in order; no empty tokens; case kept."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def clean_text(text, chars: str = MAIL_DELETE_CHARS, extra: str = "") -> Column:
    """``text`` with every character of ``chars`` and ``extra`` deleted."""
    return F.translate(_col(text), chars + extra, "")


def letter_terms(text, min_len: int = 2, max_len: int = 15) -> Column:
    """Lower-cased maximal letter runs of ``text`` whose length is within bounds."""
    runs = F.transform(F.regexp_extract_all(_col(text), F.lit(LETTER_RUN_PATTERN), 0), F.lower)
    return F.filter(runs, lambda t: F.length(t).between(min_len, max_len))


def base_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path) -> Column:
    """The part of a path before its last '/' (empty when there is none)."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def label_name(prediction, negative: float = 0.0) -> Column:
    """'SPAM' for the spam class (0.0 by default), otherwise 'NOT SPAM'."""
    return F.when(_col(prediction) == negative, F.lit("SPAM")).otherwise(F.lit("NOT SPAM"))
