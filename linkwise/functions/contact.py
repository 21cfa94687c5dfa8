"""Email and landline cleansers.

Both keep a value unchanged when it passes and replace it by null
otherwise; null in gives null out.  There is no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted email shape: local part of letters, digits and . + _ -, an '@',
# a domain of letters, digits and . _ -, a final dot, then ASCII letters only
# (possibly none).  \A and \z anchor the whole value, so a trailing line
# break is rejected.
EMAIL_PATTERN = r"\A[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+[.][a-zA-Z]*\z"

# A cleansed landline has exactly this many characters once hyphens are removed.
LANDLINE_LENGTH = 10


def email_clean(email: Column) -> Column:
    return F.when(email.rlike(EMAIL_PATTERN), email)


def landline_clean(landline: Column) -> Column:
    stripped = F.translate(landline, "-", "")
    return F.when(F.length(stripped) == LANDLINE_LENGTH, stripped)
