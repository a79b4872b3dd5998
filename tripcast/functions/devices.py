"""Device family and operating-system flags from free-text device names.

A flag is 1 when the device text matches its pattern anywhere, case-sensitively,
with no trimming; flags overlap ('Mac Desktop' is both Desktop and iOS). A NULL
device sets no flag.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_LITERAL_ALTERNATION = re.compile(r"[A-Za-z0-9_ ]+(\|[A-Za-z0-9_ ]+)*")

# Flag suffix -> unanchored, case-sensitive regular expression over the device text.
DEVICE_PATTERNS = {
    "Desktop": "Desktop",
    "Phone": "iPhone|SmartPhone|Phone",
    "Tablet": "Tablet|iPad",
    "Dev_Unknown": "Unknown",
    "iOS": "Mac|iPhone|iPad|iPod",
    "Windows": "Windows",
    "Android": "Android",
    "Others": "Others",
}


def matches_anywhere(c: Column, pattern: str) -> Column:
    """Unanchored, case-sensitive regex match; plain word alternations use ``contains``.

    ``'Tablet|iPad'`` becomes ``contains('Tablet') OR contains('iPad')``, which
    has the same meaning and avoids the regex engine on the hot path.
    """
    if _LITERAL_ALTERNATION.fullmatch(pattern):
        return reduce(lambda a, b: a | b, [c.contains(word) for word in pattern.split("|")])
    return c.rlike(pattern)


def regex_flag(c: Column, pattern: str) -> Column:
    """1 when ``pattern`` matches somewhere in ``c``; 0 otherwise, NULL included."""
    return F.coalesce(matches_anywhere(c, pattern), F.lit(False)).cast("int")


def device_flags(c: Column, prefix: str, patterns: dict[str, str] | None = None) -> list[Column]:
    """One ``<prefix><name>`` 0/1 column per pattern, in the patterns' order."""
    patterns = DEVICE_PATTERNS if patterns is None else patterns
    return [regex_flag(c, p).alias(f"{prefix}{name}") for name, p in patterns.items()]
