"""Cleansers for customer contact fields.

All are built from ``regexp_replace``/``translate``/``substring`` so they run inside whole-stage
code generation. Regular expressions are Java's: ``\\s`` is space, tab, line feed, vertical tab,
form feed and carriage return, and does not match the no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.schemas import INVALID_PHONE

# The five name-repair patterns, in the order they are applied.
NAME_KEEP_ONLY = r"[^a-zA-Z\s']"          # 1. keep ASCII letters, whitespace, apostrophe
NAME_WHITESPACE_RUN = r"\s+"              # 2. one space per whitespace run
NAME_LEADING_NON_LETTERS = r"^[^a-zA-Z]+" # 3. drop leading non-letters
NAME_SPACE_BEFORE_LOWER = r"\s(?=[a-z])"  # 4. rejoin a word broken before a lower-case letter


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_email(c: Column | str) -> Column:
    """Delete every line feed; nothing else changes (no trim, case folding or validation)."""
    return F.translate(_col(c), "\n", "")


def clean_address(c: Column | str) -> Column:
    """Replace each run of line feeds by one space; neighbouring spaces and CRs stay."""
    return F.regexp_replace(_col(c), r"\n+", " ")


def clean_name(c: Column | str) -> Column:
    """Repair a person's name in five fixed steps; case never changes and NULL stays NULL."""
    step1 = F.regexp_replace(_col(c), NAME_KEEP_ONLY, "")
    step2 = F.regexp_replace(step1, NAME_WHITESPACE_RUN, " ")
    step3 = F.regexp_replace(step2, NAME_LEADING_NON_LETTERS, "")
    step4 = F.regexp_replace(step3, NAME_SPACE_BEFORE_LOWER, "")
    return F.trim(step4)


def clean_phone(c: Column | str) -> Column:
    """Format the digits of a phone as ``ddd-ddd-dddd`` plus an optional ``x`` extension.

    Exactly ten digits give the plain form; more give the plain form of the first ten, ``x``
    and digits 11 to 30. Fewer than ten, or NULL, give ``Invalid phone``.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    n = F.length(digits)
    base = F.concat(
        F.substring(digits, 1, 3), F.lit("-"),
        F.substring(digits, 4, 3), F.lit("-"),
        F.substring(digits, 7, 4),
    )
    return (
        F.when(n == 10, base)
        .when(n > 10, F.concat(base, F.lit("x"), F.substring(digits, 11, 20)))
        .otherwise(F.lit(INVALID_PHONE))
    )
