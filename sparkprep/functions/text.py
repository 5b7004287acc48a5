"""String expressions: Unicode trimming, Python-style title case, tidy names.

All are built from JVM-side functions so they stay inside whole-stage codegen
(title case uses a higher-order ``transform``, still JVM-side).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII information separators 0x1C-0x1F.
_WS = r"[\s\x{1C}-\x{1F}]"
TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# Letters that have a case, as Unicode defines it, and runs of these and of anything else.
CASED = r"\p{IsUppercase}\p{IsLowercase}\p{Lt}"
TITLE_PIECES = f"[{CASED}]+|[^{CASED}]+"
CASED_RUN = f"^[{CASED}]"


def unicode_trim(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` keeps tabs and NBSP)."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


def title_case(c: Column) -> Column:
    """Python ``str.title``: each run of cased letters gets one capital.

    ``initcap`` only capitalizes after spaces, so ``1-URGENT`` would stay
    ``1-urgent``; here it becomes ``1-Urgent`` and ``o'neil`` ``O'Neil``.
    Of a single letter ``initcap`` gives the title case: ``ß`` becomes ``Ss``.
    """
    pieces = F.regexp_extract_all(c, F.lit(f"({TITLE_PIECES})"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(p.rlike(CASED_RUN),
                         F.concat(F.initcap(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
        .otherwise(p))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


_NAME_WORDS = re.compile(r"[^\W_]+")


def tidy_name(name: str) -> str:
    """Lower-case snake form of one header; may return the empty string."""
    return "_".join(_NAME_WORDS.findall(name.lower()))


def tidy_names(names: list[str]) -> list[str]:
    """Tidy every header; empty results become ``column_<position>`` and
    repeats get ``_2``, ``_3``, ... so that all names differ."""
    out: list[str] = []
    taken: set[str] = set()
    for pos, name in enumerate(names, start=1):
        base = tidy_name(name) or f"column_{pos}"
        new, k = base, 1
        while new in taken:
            k += 1
            new = f"{base}_{k}"
        taken.add(new)
        out.append(new)
    return out
