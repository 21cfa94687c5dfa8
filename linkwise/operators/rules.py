"""Matching rules and their key tables.

An exact rule holds for two records when every one of its columns is equal
and not null on both sides; comparison is exact text (case, spaces and
Unicode form count).  Rule numbers are priorities: a lower number wins.

Rule keys of all rules are stacked into one table with columns
``rule_no, k1, k2, k3, k4`` (parts beyond a rule's width are the empty
string), so that one equi-join or one aggregation serves every rule, and
the composite text keys of the master, which can collide (``a_b`` + ``c``
versus ``a`` + ``b_c``), are never joined on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight exact rules, by rule number: the columns that must agree.
EXACT_RULES: list[tuple[int, list[str]]] = [
    (1, ["first_name", "ip_address"]),
    (2, ["first_name", "username"]),
    (3, ["first_name", "DOB", "City"]),
    (4, ["first_name", "Postcode"]),
    (5, ["DOB", "Postcode"]),
    (6, ["Address1", "Postcode"]),
    (7, ["first_name", "last_name", "Address1", "City"]),
    (8, ["first_name", "MobilePhone"]),
]

# The documented four-of-five rule: at least this many of these fields agree.
FOUR_OF_FIVE_RULE = 9
FOUR_OF_FIVE_FIELDS = ["first_name", "last_name", "DOB", "email", "Postcode"]
FOUR_OF_FIVE_MIN_AGREE = 4

# Any pair agreeing on four of the five fields agrees fully on one of these blocks.
FOUR_OF_FIVE_BLOCKS = [["email", "DOB"], ["first_name", "last_name", "Postcode"]]

KEY_WIDTH = 4
KEY_COLUMNS = [f"k{i + 1}" for i in range(KEY_WIDTH)]
RULE_KEY = ["rule_no"] + KEY_COLUMNS


def _key_parts(cols: list[str]) -> list[Column]:
    parts = [F.col(c).alias(f"k{i + 1}") for i, c in enumerate(cols)]
    parts += [F.lit("").alias(f"k{i + 1}") for i in range(len(cols), KEY_WIDTH)]
    return parts


def rule_keys(df: DataFrame, carry: list[str], rules: list[tuple[int, list[str]]] = EXACT_RULES) -> DataFrame:
    """One row per (row of ``df``, rule whose columns are all non-null): ``carry..., rule_no, k1..k4``.

    One scan: each row emits an array with one key struct per rule (null
    when a part is null), exploded and filtered.
    """
    keys = []
    for rule_no, cols in rules:
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        keys.append(F.when(present, F.struct(F.lit(rule_no).alias("rule_no"), *_key_parts(cols))))
    exploded = df.select(*[F.col(c) for c in carry], F.explode(F.array(*keys)).alias("_rk"))
    return exploded.where(F.col("_rk").isNotNull()).select(*carry, *[F.col(f"_rk.{c}").alias(c) for c in RULE_KEY])


def key_parts_array(rule_no_col: str = "rule_no") -> Column:
    """The key parts of a stacked rule key as an array, without the padding."""
    widths = F.create_map(*[x for rule_no, cols in EXACT_RULES for x in (F.lit(rule_no), F.lit(len(cols)))])
    return F.slice(F.array(*[F.col(k) for k in KEY_COLUMNS]), 1, widths[F.col(rule_no_col)])
