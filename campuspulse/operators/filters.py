"""Row filters: deployment selection, LIKE and regex searches, student memberships, id and time cut-offs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.patterns import deployment_regexes, like_filter, matches_ci, student_name


def deployment_filter(
    classes: DataFrame, semester="all", subject: str = "all", list_all: int = 0, **org_names
) -> DataFrame:
    """The classes of one deployment (see ``deployment_regexes`` for the rules). Regexes cannot reach Parquet, so
    this runs once on the class table and every report joins from its result."""
    include, exclude = deployment_regexes(semester, subject, list_all, **org_names)
    return classes.filter(matches_ci(F.col("urn"), include) & ~matches_ci(F.col("urn"), exclude))


def urn_like_filter(df: DataFrame, include: str, exclude: str | None = None) -> DataFrame:
    """Rows whose ``urn`` matches the LIKE pattern ``include`` and not ``exclude``, ignoring case."""
    return df.filter(like_filter(F.col("urn"), include, exclude))


def class_search(
    classes: DataFrame, regex: str | None = None, contains: str | None = None, exclude_urns: Sequence[str] = ()
) -> DataFrame:
    """Classes whose urn matches ``regex`` (case-sensitive, unanchored), or whose urn holds ``contains`` ignoring
    case, less an exact list of URNs."""
    if regex is not None:
        return classes.filter(F.col("urn").rlike(regex))
    cond = F.lower(F.col("urn")).contains((contains or "").lower())
    if exclude_urns:
        cond = cond & ~F.col("urn").isin(list(exclude_urns))
    return classes.filter(cond)


def student_members(memberships: DataFrame, users: DataFrame, role: int | None = 2, marker: str = "lausd") -> DataFrame:
    """Student memberships: role ``role`` (any role when None) and a school-style username. Memberships of users
    missing from ``users`` are dropped; repeated membership rows count once."""
    m = memberships.select("user_id", "class_id", "user_class_role_id")
    if role is not None:
        m = m.filter(F.col("user_class_role_id") == role)
    m = m.dropDuplicates(["user_id", "class_id"]).drop("user_class_role_id")
    u = users.select(F.col("id").alias("user_id"), "username").filter(student_name(F.col("username"), marker))
    return m.join(u, "user_id", "inner").select("user_id", "class_id", "username")


def rows_after(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``cutoff`` (pushed down to the Parquet scan)."""
    bound = F.to_timestamp_ntz(F.lit(cutoff)) if isinstance(cutoff, str) else F.lit(cutoff)
    return df.filter(F.col(column) > bound)


def first_rows_after(df: DataFrame, column: str, cutoff, k: int, descending: bool = False) -> DataFrame:
    """The k rows with ``column`` strictly greater than ``cutoff``, taken from the smallest values (or the greatest
    when ``descending``), with ``ord`` 1..k in that order. A distributed top-k: each partition keeps k rows."""
    from pyspark.sql import Window

    order = F.col(column).desc() if descending else F.col(column).asc()
    top = rows_after(df, column, cutoff).orderBy(order).limit(k)
    # At most k rows remain, so this window is bounded by k.
    return top.withColumn("ord", F.row_number().over(Window.orderBy(order)).cast("int"))
