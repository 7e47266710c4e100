"""Row and masking policies as Column expressions of a principal.

Policies are plain expressions applied before any caller filter, so Catalyst
keeps them inside whole-stage code generation.  They shape published data;
they are not a security boundary for someone who can read the source files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GLOBAL_ROLE = "GLOBAL_ANALYST"
REGIONAL_SUFFIX = "_ANALYST"
PRIVILEGED_ROLES = ("ACCOUNTADMIN",)
# The masking rule replaces every match of ".+@" (greedy; "." does not cross a
# line break) with "***@".  Per line that is exactly one match, from the line
# start through the line's last "@" (when that "@" is not the line's first
# character), so the pattern is anchored at line starts: same result, but
# linear in the text instead of retrying the greedy match at every position.
EMAIL_MASK_PATTERN = "(?m)^.+@"
EMAIL_MASK = "***@"


def region_of(principal: str) -> str | None:
    """Region a regional role may see ('EMEA_ANALYST' -> 'EMEA'); None for other roles."""
    if principal == GLOBAL_ROLE or not principal.endswith(REGIONAL_SUFFIX):
        return None
    return principal[: -len(REGIONAL_SUFFIX)] or None


def regional_row_filter(principal: str, region_col: str = "data_region") -> Column:
    """Default-deny row policy: global role sees all, '<R>_ANALYST' sees region R, others nothing."""
    if principal == GLOBAL_ROLE:
        return F.lit(True)
    region = region_of(principal)
    if region is None:
        return F.lit(False)
    return F.coalesce(F.col(region_col) == F.lit(region), F.lit(False))


def mask_email_text(col: Column) -> Column:
    """Replace every greedy match of '.+@' (dot not matching newline) with '***@'."""
    return F.regexp_replace(col, EMAIL_MASK_PATTERN, EMAIL_MASK)


def is_privileged(principal: str) -> bool:
    return principal in PRIVILEGED_ROLES
