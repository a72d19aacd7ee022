"""Pattern-based reading of SQL text: normalise, find referenced tables and CTE names.

These are column expressions, so a query log of any size is read in parallel, one text per row,
without a parser. They accept invalid SQL and make the known mistakes of pattern matching:
comma joins are missed, keywords inside string literals count, and ``extract(x from y)`` yields
a false reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it, including the ASCII separators 0x1C-0x1F.
WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]+"
BLOCK_COMMENT = r"/\*[\s\S]*?\*/"
LINE_COMMENT = r"--[^\n]*"
# A maximal run of non-space characters, a space, 'as', non-word characters, then '('.
CTE_NAME = r"(?U)(\S+)\sas\W*\("
# Characters removed from a lineage parent token.
PARENT_STRIP = '[])"'
# Punctuation removed from lineage summary names.
SUMMARY_STRIP = '[]"`(),;'
TARGET_NAME = (
    r"(?U)(?:^|\s)(?:insert into(?: table\b)?|insert overwrite table|create table|create view"
    r"|create or replace view)\s(\S+)"
)
# The name is looked at, not consumed, as it may itself be a keyword before a name.
SOURCE_NAME = r"(?U)\b(?:from|join)\b(?=\s?(\S+))"


def normalize_sql(sql: Column) -> Column:
    """Lower-case, drop block then line comments, collapse white space to single spaces."""
    text = F.lower(sql)
    text = F.regexp_replace(text, BLOCK_COMMENT, "")
    text = F.regexp_replace(text, LINE_COMMENT, "")
    text = F.regexp_replace(text, WHITESPACE, " ")
    return F.regexp_replace(text, "^ | $", "")


def tokens(normalized: Column) -> Column:
    """Space-separated tokens of normalised text (empty text has none)."""
    return F.filter(F.split(normalized, " "), lambda t: t != "")


def raw_references(normalized: Column) -> Column:
    """Tokens whose preceding token ends with 'from' or 'join' (no word boundary)."""
    toks = tokens(normalized)
    picked = F.transform(
        toks,
        lambda t, i: F.when(
            (i > 0)
            & (
                F.element_at(toks, i).endswith("from")
                | F.element_at(toks, i).endswith("join")
            ),
            t,
        ),
    )
    return F.filter(picked, lambda t: t.isNotNull())


def cte_names(normalized: Column) -> Column:
    """Names introduced as ``name as (`` in normalised text, punctuation kept."""
    return F.regexp_extract_all(normalized, F.lit(CTE_NAME), 1)


def lineage_parents_of(normalized: Column) -> Column:
    """Distinct direct parents of one text.

    Raw references minus the text's CTE names (exact match), then tokens opening a subquery
    dropped, then brackets, closing parentheses and double quotes deleted; an emptied token stays.
    """
    refs = F.array_except(F.array_distinct(raw_references(normalized)), cte_names(normalized))
    kept = F.filter(refs, lambda t: ~t.startswith("("))
    return F.array_distinct(F.transform(kept, lambda t: F.translate(t, PARENT_STRIP, "")))


def summary_names(statement: Column, pattern: str, skip_subqueries: bool) -> Column:
    """Names after keywords in one statement, punctuation stripped, empties dropped."""
    found = F.regexp_extract_all(statement, F.lit(pattern), 1)
    if skip_subqueries:
        found = F.filter(found, lambda t: ~t.startswith("("))
    stripped = F.transform(found, lambda t: F.translate(t, SUMMARY_STRIP, ""))
    return F.filter(stripped, lambda t: t != "")
