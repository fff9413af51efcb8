"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first``, one space, ``last`` as stored; null if either part is null."""
    f = F.col(first) if isinstance(first, str) else first
    last_c = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), last_c)


def capitalize_first(text: Column | str) -> Column:
    """First character upper case, the rest lower case, nothing trimmed.

    Unlike ``initcap`` this does not capitalise every word: ``"mary ann"`` becomes
    ``"Mary ann"``.  Case mapping follows Unicode rules.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))
