"""Column expressions for cleaning text and parsing topic codes.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it runs inside the JVM and is pushed into whole-stage code generation where
Spark can.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate tokens: exactly those Python's ``str.split()``
# treats as white space (U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000), as one Java regex.
WHITESPACE_RUN = (
    r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)

# A token that reads as a floating-point number once lower-cased: optional
# sign, then digits with an optional point and exponent, or inf, infinity,
# nan. Any Unicode decimal digit counts as a digit.
NUMERIC_TOKEN = (
    r"^[+-]?((\p{Nd}+\.?\p{Nd}*|\.\p{Nd}+)(e[+-]?\p{Nd}+)?|inf|infinity|nan)$"
)

# The four top-level topic codes used when a caller names no categories.
DEFAULT_CATEGORIES = ("CCAT", "ECAT", "GCAT", "MCAT")


def normalise_categories(categories: Iterable[str] | None) -> tuple[str, ...]:
    """Upper-case and de-duplicate a category list, keeping a stable order."""
    chosen = DEFAULT_CATEGORIES if categories is None else tuple(categories)
    out: list[str] = []
    for c in chosen:
        u = c.upper()
        if u not in out:
            out.append(u)
    if not out:
        raise ValueError("at least one category is required")
    return tuple(sorted(out))


def raw_pieces(text: Column) -> Column:
    """Lower-case ``text`` (NULL as empty) and split it at runs of white space."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), WHITESPACE_RUN, -1)


def is_word(token: Column) -> Column:
    """True for a non-empty token that does not read as a number."""
    return (token != F.lit("")) & ~token.rlike(NUMERIC_TOKEN)


def is_piece(token: Column) -> Column:
    """True for a non-empty piece of a split."""
    return token != F.lit("")


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_in_sql(column: str, words: Iterable[str]) -> str:
    """SQL for "``column`` is not one of ``words``"; Spark turns the list into
    a hash set. Built as one expression string, so a long list costs one
    call to the JVM rather than one per entry."""
    values = sorted(set(words))
    if not values:
        return "true"
    return f"NOT ({column} IN ({', '.join(sql_string(v) for v in values)}))"


def clean_token_array(text: str, stopwords: Iterable[str] | None,
                      drop_numbers: bool = True) -> Column:
    """The cleaned token list of the string column named ``text`` as an
    ``array<string>``.

    Tokens keep their order and repeats. ``stopwords`` must already be
    lower-cased; it is compiled into the plan as a hash set, so callers pass a
    list whose size they have checked (see ``operators.tokens.StopList``).
    """
    conds = ["t <> ''"]
    if drop_numbers:
        conds.append(f"NOT (t RLIKE {sql_string(NUMERIC_TOKEN)})")
    if stopwords:
        conds.append(not_in_sql("t", stopwords))
    return F.expr(f"filter(split(lower(coalesce({text}, '')), {sql_string(WHITESPACE_RUN)}, -1), "
                  f"t -> {' AND '.join(conds)})")


def parse_label_array(raw_labels: Column, categories: Iterable[str]) -> Column:
    """Target categories in a label line: upper-case, split on every comma,
    keep pieces exactly equal to a category (untrimmed, repeats kept)."""
    cats = list(categories)
    pieces = F.split(F.upper(F.coalesce(raw_labels, F.lit(""))), ",", -1)
    return F.filter(pieces, lambda p: p.isin(cats))


def gold_pieces(raw_labels: Column) -> Column:
    """Gold codes as written: split on commas, no case change or trimming."""
    return F.split(F.coalesce(raw_labels, F.lit("")), ",", -1)


def is_hit(label: Column, raw_labels: Column) -> Column:
    """True when ``label`` equals one of the comma-separated gold pieces.

    NULL gold never hits."""
    return F.coalesce(F.array_contains(F.split(raw_labels, ",", -1), label),
                      F.lit(False))
