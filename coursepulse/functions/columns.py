"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Secret used for pseudonyms when the caller gives none (demo data only).
DEFAULT_SECRET = "demo-secret"

#: Decimal type of landed grades.
GRADE_TYPE = "decimal(10,5)"


def pseudonym(course_id: Column | str, user_id: Column | str, secret: str) -> Column:
    """Lower-case hex SHA-256 of ``secret:course_id:user_id`` (UTF-8)."""
    return F.sha2(F.concat_ws(":", F.lit(secret), F.col(course_id) if isinstance(course_id, str)
                              else course_id,
                              F.col(user_id) if isinstance(user_id, str) else user_id), 256)


def is_student(role: Column | str = "role") -> Column:
    """True for the exact role short name ``student`` (case and blanks matter)."""
    col = F.col(role) if isinstance(role, str) else role
    return F.coalesce(col == F.lit("student"), F.lit(False))


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(value, places).cast("double")


def minus_one_grade() -> Column:
    """The -1 that stands for an absent grade, typed like landed grades."""
    return F.lit(-1).cast(GRADE_TYPE)


def has_real_grade(grade: Column | str = "grade") -> Column:
    """A grade that is present and not the -1 marker."""
    col = F.col(grade) if isinstance(grade, str) else grade
    return col.isNotNull() & (col != F.lit(-1))
