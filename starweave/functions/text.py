"""Text cleansing rules.

The loads turn a NULL into the text ``'None'`` before applying a rule, because that is what the
warehouse has always stored for a missing value (``'None'`` phone and category, ``'NONE'`` state,
``'none'`` status). Pass ``null_text=None`` to keep NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "None"

# A character that is not a cased letter (Unicode categories Lu, Ll, Lt) ends a word.
_AFTER_NON_LETTER = r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_to_text(c, text: str | None = NULL_TEXT) -> Column:
    """Replace NULL by ``text``; with ``text=None`` the column is returned unchanged."""
    c = _col(c)
    return c if text is None else F.coalesce(c, F.lit(text))


def phone_digits(c) -> Column:
    """Keep only Unicode decimal digits (category Nd), in order; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"\P{Nd}", "")


def phone_format(c, null_text: str | None = NULL_TEXT) -> Column:
    """Exactly ten digits become ``(XXX) XXX-XXXX``; anything else is kept as it came."""
    src = null_to_text(c, null_text)
    d = phone_digits(src)
    formatted = F.concat(F.lit("("), F.substring(d, 1, 3), F.lit(") "), F.substring(d, 4, 3),
                         F.lit("-"), F.substring(d, 7, 4))
    return F.when(F.length(d) == 10, formatted).otherwise(src)


def state_upper(c, null_text: str | None = NULL_TEXT) -> Column:
    """Upper-case with the full Unicode mapping; no trimming, abbreviation or check."""
    return F.upper(null_to_text(c, null_text))


def status_lower(c, null_text: str | None = NULL_TEXT) -> Column:
    """Lower-case with the full Unicode mapping; no trimming or check against known values."""
    return F.lower(null_to_text(c, null_text))


def category_title(c, null_text: str | None = NULL_TEXT) -> Column:
    """Title case in which any character other than a cased letter starts a new word.

    ``'e-books'`` gives ``'E-Books'`` and ``"men's wear"`` gives ``"Men'S Wear"``, unlike
    ``initcap``, which starts words only after blanks. The text is split after every non-letter,
    each piece is capitalised and the pieces are joined again, all inside the JVM.
    """
    src = null_to_text(c, null_text)
    pieces = F.split(src, _AFTER_NON_LETTER)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def strip_blanks(c) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_email(c) -> Column:
    """E-mail compared ignoring surrounding white space and case."""
    return F.lower(strip_blanks(c))


def normalize_status(c) -> Column:
    """Status compared trimmed and lower-cased, NULL as ``'none'``, ``'canceled'`` spelled
    ``'cancelled'``."""
    s = F.lower(strip_blanks(F.coalesce(_col(c), F.lit("none"))))
    return F.when(s == "canceled", F.lit("cancelled")).otherwise(s)
