"""Mobile number normalisation over a numbering-plan table.

The plan has one row per region: ``region, calling_code, idd_prefix,
trunk_prefix, min_len, max_len, valid_regex``.  It is a small, fixed table
(at most one row per dialling region in the world), so it is broadcast and
every record is normalised in place, with no shuffle of the records.

For a number and the record's ``Country``:

1. ``digits`` are the ASCII digits of the number.
2. The number is international when, trimmed, it starts with ``+`` or its
   digits start with the international dialling prefix of the Country's
   region.  The ``+`` or that prefix is dropped; the calling code is the
   longest 1-3 digit prefix that is a calling code of the plan, and the rest
   is the national number.
3. Otherwise the Country's region gives the calling code, and the national
   number is the first valid of: the digits, the digits less a leading
   calling code, the digits less a leading trunk prefix.  When none is
   valid, the trunk-stripped digits are used when they apply, else the
   digits.
4. A national number is valid when it wholly matches the pattern of some
   region with that calling code.  An invalid one becomes its longest valid
   proper prefix, if there is one (over-long numbers lose trailing digits).
5. The clean number is the calling code followed by the national number
   without leading zeros; it is null without digits or calling code, or when
   the national number, repaired if need be, does not have 2 to 17 digits.

Country must equal a region code exactly, so ``gb`` or ``United Kingdom``
name no region.  Invalid but readable numbers are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shortest and longest national significant number that is kept.
MIN_NATIONAL_DIGITS = 2
MAX_NATIONAL_DIGITS = 17

# Calling codes have one to three digits.
MAX_CALLING_CODE_DIGITS = 3



def region_plan(plan: DataFrame) -> DataFrame:
    """One row per region with the combined validity pattern of its calling code."""
    return (
        plan.select("region", "calling_code", "idd_prefix", "trunk_prefix")
        .join(code_patterns(plan).withColumnRenamed("calling_code", "_cc"),
              F.col("calling_code") == F.col("_cc"))
        .drop("_cc")
    )


def code_patterns(plan: DataFrame) -> DataFrame:
    """One row per calling code: a pattern that wholly matches a valid national number of any region with that code."""
    alternatives = F.concat(F.lit("(?:"), F.col("valid_regex"), F.lit(")"))
    return plan.groupBy("calling_code").agg(
        F.concat(F.lit("^(?:"), F.concat_ws("|", F.sort_array(F.collect_set(alternatives))), F.lit(")$")).alias("pattern")
    )


@dataclass(frozen=True)
class PhoneParts:
    """Columns describing a parsed mobile number."""

    calling_code: Column
    national: Column      # national number before repair
    pattern: Column       # validity pattern of the calling code
    repaired: Column      # national number after repair (longest valid prefix)


def longest_valid_prefix(national: Column, pattern: Column) -> Column:
    """Longest proper prefix of ``national`` wholly matching ``pattern``, else null.

    No number that is kept has more than ``MAX_NATIONAL_DIGITS``, so longer
    prefixes are not tried, however many digits were typed.
    """
    prefixes = F.transform(
        F.sequence(F.least(F.length(national) - 1, F.lit(MAX_NATIONAL_DIGITS)), F.lit(1), F.lit(-1)),
        lambda n: national.substr(F.lit(1), n),
    )
    valid = F.filter(prefixes, lambda p: F.regexp_like(p, pattern))
    return F.when(F.length(national) >= 2, F.try_element_at(valid, F.lit(1)))


def _is_valid(national: Column, pattern: Column) -> Column:
    return F.coalesce(F.regexp_like(national, pattern), F.lit(False))


def with_phone_parts(df: DataFrame, plan: DataFrame, number: str = "MobilePhone", country: str = "Country") -> tuple[DataFrame, PhoneParts]:
    """Attach calling code, national number and pattern columns for ``number``.

    Returns the widened DataFrame and the columns describing the parse; the
    helper columns are prefixed ``_ph_`` and dropped by the callers.
    """
    regions = F.broadcast(region_plan(plan).select(
        F.col("region").alias("_ph_region"),
        F.col("calling_code").alias("_ph_region_cc"),
        F.col("idd_prefix").alias("_ph_idd"),
        F.col("trunk_prefix").alias("_ph_trunk"),
        F.col("pattern").alias("_ph_region_pattern"),
    ))
    codes = code_patterns(plan)
    out = df.join(regions, F.col(country) == F.col("_ph_region"), "left")

    digits = F.regexp_replace(F.col(number), "[^0-9]", "")
    plus = F.startswith(F.trim(F.col(number)), F.lit("+"))
    idd_hit = ~plus & F.col("_ph_idd").isNotNull() & F.startswith(digits, F.col("_ph_idd"))
    out = out.withColumns({
        "_ph_digits": digits,
        "_ph_intl": F.coalesce(plus | idd_hit, F.lit(False)),
        "_ph_intl_digits": F.when(plus, digits).when(idd_hit, digits.substr(F.length(F.col("_ph_idd")) + 1, F.length(digits))),
    })

    # International numbers: the longest leading calling code of the plan.
    for width in range(MAX_CALLING_CODE_DIGITS, 0, -1):
        side = F.broadcast(codes.select(F.col("calling_code").alias(f"_ph_cc{width}"), F.col("pattern").alias(f"_ph_pat{width}")))
        out = out.join(side, F.substring(F.col("_ph_intl_digits"), 1, width) == F.col(f"_ph_cc{width}"), "left")
    intl_cc = F.coalesce(*[F.col(f"_ph_cc{w}") for w in range(MAX_CALLING_CODE_DIGITS, 0, -1)])
    intl_pattern = F.coalesce(*[F.col(f"_ph_pat{w}") for w in range(MAX_CALLING_CODE_DIGITS, 0, -1)])
    intl_national = F.col("_ph_intl_digits").substr(F.length(intl_cc) + 1, F.length("_ph_intl_digits"))

    # National numbers: the Country's region, trying the plain, calling-code-stripped and trunk-stripped digits.
    d = F.col("_ph_digits")
    region_cc = F.col("_ph_region_cc")
    region_pattern = F.col("_ph_region_pattern")
    trunk = F.col("_ph_trunk")
    less_cc = F.when(F.startswith(d, region_cc), d.substr(F.length(region_cc) + 1, F.length(d)))
    less_trunk = F.when(trunk.isNotNull() & F.startswith(d, trunk), d.substr(F.length(trunk) + 1, F.length(d)))
    national_national = (
        F.when(_is_valid(d, region_pattern), d)
        .when(_is_valid(less_cc, region_pattern), less_cc)
        .when(_is_valid(less_trunk, region_pattern), less_trunk)
        .otherwise(F.coalesce(less_trunk, d))
    )

    intl = F.col("_ph_intl")
    out = out.withColumns({
        "_ph_cc": F.when(intl, intl_cc).otherwise(region_cc),
        "_ph_national": F.when(intl, intl_national).otherwise(F.when(region_cc.isNotNull(), national_national)),
        "_ph_pattern": F.when(intl, intl_pattern).otherwise(region_pattern),
    })
    national = F.col("_ph_national")
    pattern = F.col("_ph_pattern")
    repaired = F.when(_is_valid(national, pattern), national).otherwise(
        F.coalesce(longest_valid_prefix(national, pattern), national)
    )
    out = out.drop(
        "_ph_region", "_ph_region_cc", "_ph_idd", "_ph_trunk", "_ph_region_pattern",
        "_ph_digits", "_ph_intl", "_ph_intl_digits",
        *[f"_ph_cc{w}" for w in range(1, MAX_CALLING_CODE_DIGITS + 1)],
        *[f"_ph_pat{w}" for w in range(1, MAX_CALLING_CODE_DIGITS + 1)],
    )
    return out, PhoneParts(F.col("_ph_cc"), national, pattern, repaired)


def mobile_clean(parts: PhoneParts) -> Column:
    """Calling code plus national number without leading zeros, or null."""
    length = F.length(parts.repaired)
    readable = (
        parts.calling_code.isNotNull()
        & parts.repaired.isNotNull()
        & length.between(MIN_NATIONAL_DIGITS, MAX_NATIONAL_DIGITS)
    )
    return F.when(readable, F.concat(parts.calling_code, F.regexp_replace(parts.repaired, "^0+", "")))


def mobile_valid(parts: PhoneParts) -> Column:
    """True when the clean number exists and its final national number is valid; never null."""
    return F.coalesce(mobile_clean(parts).isNotNull() & F.regexp_like(parts.repaired, parts.pattern), F.lit(False))


def normalize_mobiles(df: DataFrame, plan: DataFrame, number: str = "MobilePhone", country: str = "Country") -> DataFrame:
    """Replace ``number`` by its clean form, keeping every row and every other column."""
    cols = df.columns
    out, parts = with_phone_parts(df, plan, number, country)
    return out.select(*[mobile_clean(parts).alias(c) if c == number else F.col(c) for c in cols])
