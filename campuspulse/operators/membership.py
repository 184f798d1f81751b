"""Class membership operators: sync policy, required members, role lists, rosters and pseudonymous class keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.text import folder_key
from campuspulse.operators.filters import class_search
from campuspulse.operators.joins import attach_one_row

ROLE_NAMES = {1: "privileged", 2: "restricted"}


def _member_names(memberships: DataFrame, users: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """(class_id, user_id, role, username) of memberships whose user exists; repeated rows count once. With
    ``classes`` (a frame with class_id) the memberships are restricted to those classes before any join."""
    u = users.select(F.col("id").alias("user_id"), "username")
    m = memberships.select("class_id", "user_id", "user_class_role_id")
    if classes is not None:
        m = m.join(classes.select("class_id"), "class_id", "left_semi")
    return m.dropDuplicates(["class_id", "user_id"]).join(u, "user_id", "inner")


def policy_accounts(
    users: DataFrame,
    memberships: DataFrame,
    classes: DataFrame,
    class_terms: Sequence[str] = ("account_policy", "ids"),
    name_terms: Sequence[str] = ("pilotnet-", "guest-"),
) -> DataFrame:
    """Distinct (username, password) of members who are enabled, dot-free and in a class whose URN holds one of
    ``class_terms``, or whose username holds one of ``name_terms`` (the name test bypasses the others). All tests
    ignore case. Users without any membership never appear."""
    urn = F.lower(F.col("urn"))
    name = F.lower(F.col("username"))
    in_policy_class = F.lit(False)
    for term in class_terms:
        in_policy_class = in_policy_class | F.coalesce(urn.contains(term.lower()), F.lit(False))
    named = F.lit(False)
    for term in name_terms:
        named = named | name.contains(term.lower())
    # The two branches of the OR are computed apart: the name branch needs no class at all, and the class branch
    # joins memberships only with the (few) policy classes, so the public class -- a large share of all
    # memberships -- never meets the class table in a skewed join.
    members = users.select(F.col("id").alias("user_id"), "username", "password", "enabled").join(
        memberships.select("user_id", "class_id"), "user_id", "inner"
    )
    by_name = members.filter(named).select("username", "password")
    policy_classes = classes.filter(in_policy_class).select(F.col("id").alias("class_id"))
    by_class = (
        members.filter(F.col("enabled") & ~F.col("username").contains("."))
        .join(policy_classes, "class_id", "left_semi")
        .select("username", "password")
    )
    return by_name.unionByName(by_class).distinct()



def missing_required(
    classes: DataFrame, memberships: DataFrame, users: DataFrame, regex: str, required: DataFrame
) -> DataFrame:
    """Classes whose URN matches ``regex`` (case-sensitive) with the number of ``required`` users (user_id,
    username) that are not among their members, any role. Every matching class is returned, n_missing >= 0."""
    chosen = classes.filter(F.col("urn").rlike(regex)).select(F.col("id").alias("class_id"), "urn")
    names = required.select("username").distinct()
    present = (
        _member_names(memberships, users, chosen)
        .join(names, "username", "left_semi")
        .select("class_id", "username")
        .distinct()
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("_present"))
    )
    n_required = names.agg(F.count(F.lit(1)).alias("_required"))
    return (
        attach_one_row(chosen.join(present, "class_id", "left"), n_required)
        .withColumn("n_missing", (F.col("_required") - F.coalesce("_present", F.lit(0))).cast("int"))
        .drop("_present", "_required")
    )


def classes_missing_users(
    classes: DataFrame, memberships: DataFrame, users: DataFrame, regex: str, required: DataFrame
) -> DataFrame:
    """Matching classes that lack at least one required user, whatever the roles."""
    return missing_required(classes, memberships, users, regex, required).filter(F.col("n_missing") > 0).select(
        "class_id", "urn", "n_missing"
    )


def grant_memberships(
    classes: DataFrame, memberships: DataFrame, users: DataFrame, regex: str, required: DataFrame, role: int = 1
) -> DataFrame:
    """For every matching class lacking a required user, one grant row per required user with ``role``; classes
    already holding all of them are untouched. The output size is (lacking classes) x (required users)."""
    lacking = classes_missing_users(classes, memberships, users, regex, required).select("class_id")
    grants = required.select(F.col("user_id"), "username").dropDuplicates(["username"])
    packed = grants.agg(F.collect_list(F.col("user_id")).alias("_ids"))
    return (
        attach_one_row(lacking, packed)
        .select("class_id", F.explode("_ids").alias("user_id"))
        .withColumn("user_class_role_id", F.lit(role).cast("int"))
    )


def apply_grants(memberships: DataFrame, grants: DataFrame) -> DataFrame:
    """The next membership table: granted pairs replace any existing role, other rows stay."""
    kept = memberships.join(grants.select("class_id", "user_id"), ["class_id", "user_id"], "left_anti")
    return kept.select("user_id", "class_id", "user_class_role_id").unionByName(
        grants.select("user_id", "class_id", "user_class_role_id")
    )


def role_name(role: Column) -> Column:
    """The API role name of a membership role code ('privileged', 'restricted'), NULL for other codes."""
    expr = None
    for code, name in ROLE_NAMES.items():
        expr = F.when(role == code, F.lit(name)) if expr is None else expr.when(role == code, F.lit(name))
    return expr


def class_role_list(memberships: DataFrame, users: DataFrame) -> DataFrame:
    """Per class, the bulk-update text 'username;role,...' sorted by username; unknown roles and users dropped."""
    items = _member_names(memberships, users).withColumn("role", role_name(F.col("user_class_role_id")))
    listed = F.array_sort(F.collect_list(F.struct("username", "role")))
    text = F.array_join(F.transform(listed, lambda s: F.concat(s["username"], F.lit(";"), s["role"])), ",")
    return items.filter("role IS NOT NULL").groupBy("class_id").agg(text.alias("role_list"))


def class_members_matching(chosen: DataFrame, memberships: DataFrame, users: DataFrame, matcher: str) -> DataFrame:
    """(class_id, user_id, user_class_role_id, username) of the chosen classes' members whose username holds
    ``matcher`` (case-sensitive)."""
    return _member_names(memberships, users, chosen).filter(F.col("username").contains(matcher))


def class_teachers(
    classes: DataFrame,
    memberships: DataFrame,
    users: DataFrame,
    term: str = "ids",
    exclude_urns: Sequence[str] = (),
    matcher: str = "lausd-",
) -> DataFrame:
    """Per class found by ``term``: (class_id, urn, teacher), the greatest matching username with role 1 or NULL."""
    chosen = class_search(classes, contains=term, exclude_urns=exclude_urns).select(
        F.col("id").alias("class_id"), "urn"
    )
    teachers = (
        class_members_matching(chosen, memberships, users, matcher)
        .filter(F.col("user_class_role_id") == 1)
        .groupBy("class_id")
        .agg(F.max("username").alias("teacher"))
    )
    return chosen.join(teachers, "class_id", "left")


def class_roster(
    classes: DataFrame,
    memberships: DataFrame,
    users: DataFrame,
    term: str = "ids",
    exclude_urns: Sequence[str] = (),
    matcher: str = "lausd-",
) -> DataFrame:
    """Per class found by ``term``: the teacher (greatest matching username with role 1, or NULL) and the sorted
    distinct matching usernames, teacher included. Classes with no match still give a row."""
    chosen = class_search(classes, contains=term, exclude_urns=exclude_urns).select(
        F.col("id").alias("class_id"), "urn"
    )
    matching = class_members_matching(chosen, memberships, users, matcher)
    per_class = matching.groupBy("class_id").agg(
        F.max(F.when(F.col("user_class_role_id") == 1, F.col("username"))).alias("teacher"),
        F.array_sort(F.collect_set("username")).alias("members"),
    )
    return chosen.join(per_class, "class_id", "left").select(
        "class_id",
        "urn",
        "teacher",
        F.coalesce(F.col("members"), F.array().cast("array<string>")).alias("members"),
    )


# School and teacher fields of a LAUSD class URN: group 1 keeps the prefix up to the semester, group 2 the subject
# and period; the two fields between them are replaced.
PSEUDONYM_PATTERN = r"(urn:class:lausd:\d.*:(?:fall|spring):).*?:.*?(:.*)"


def pseudonymise_classes(roster: DataFrame, pattern: str = PSEUDONYM_PATTERN, unknown: str = "unknown") -> DataFrame:
    """Replace the school and teacher fields of each class URN with its teacher account ('unknown' when none), then
    turn ':' into '.' for a folder-safe key. URNs that do not match keep their fields and are flagged."""
    teacher = F.coalesce(F.col("teacher"), F.lit(unknown))
    # Java replacement strings treat '\' and '$' specially; escape them in the account name.
    literal = F.replace(F.replace(teacher, F.lit("\\"), F.lit("\\\\")), F.lit("$"), F.lit("\\$"))
    replacement = F.concat(F.lit("$1"), literal, F.lit("$2"))
    matched = F.col("urn").rlike(pattern)
    rewritten_urn = F.when(matched, F.regexp_replace(F.col("urn"), F.lit(pattern), replacement)).otherwise(F.col("urn"))
    return roster.select(
        "class_id",
        "urn",
        "teacher",
        folder_key(rewritten_urn).alias("key"),
        matched.alias("rewritten"),
        *[c for c in ("members",) if c in roster.columns],
    )
