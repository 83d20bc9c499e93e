"""Text expressions: keys, item numbers, keyword tests.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gateflow.config import BLOCKER_KEYWORDS

# (?U) makes \s match every Unicode White_Space character (tab, no-break
# space, ideographic space, ...); plain trim() only removes ASCII spaces.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Strip outer white space and turn an empty result into null."""
    return F.nullif(strip_text(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when null or only white space."""
    return F.coalesce(strip_text(c) == "", F.lit(True))


def collapse_spaces(c: Column | str) -> Column:
    """Strip, collapse inner white-space runs to one space, lower-case."""
    return F.lower(F.regexp_replace(strip_text(c), _INNER_SPACE, " "))


def item_number(c: Column | str) -> Column:
    """First run of ASCII digits as a long; 9999 when none, null or over 64 bits."""
    digits = F.regexp_extract(_col(c), "([0-9]+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("long"), F.lit(9999).cast("long"))


def item_key(cost_centre: Column | str, schedule_id: Column | str) -> Column:
    """Item id built from an export line: cost centre, '-', schedule id.

    concat (not concat_ws) so a missing part gives a null key.
    """
    return F.concat(_col(cost_centre), F.lit("-"), _col(schedule_id))


def keyword_pattern(keywords: Iterable[str] = BLOCKER_KEYWORDS) -> str:
    """Case-insensitive (Unicode) alternation that also matches inside words."""
    import re

    return "(?iu)(" + "|".join(re.escape(k) for k in keywords) + ")"


def has_keyword(c: Column | str, keywords: Iterable[str] = BLOCKER_KEYWORDS) -> Column:
    """True when the text contains any keyword; null text never matches."""
    return F.coalesce(_col(c).rlike(keyword_pattern(keywords)), F.lit(False))


def contains_keyword(c: Column | str, keyword: Column | str) -> Column:
    """Case-insensitive substring test against a keyword column."""
    return F.coalesce(F.instr(F.upper(_col(c)), F.upper(_col(keyword))) > 0, F.lit(False))


def nan_text(c: Column | str) -> Column:
    """Text as the relational mirror stores it: nulls written as 'nan'."""
    return F.coalesce(_col(c).cast("string"), F.lit("nan"))
