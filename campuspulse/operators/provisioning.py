"""Bulk provisioning: campaigns fanned out to classes, numbered and random accounts, account sheets.

Definitions are few (a folder of XML files), so they are broadcast after a row-count check; every product below is
(matching classes) x (definitions), which is exactly the set of campaigns to create.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.text import csv_line, first_upper, zero_pad
from campuspulse.operators.numbering import number_rows


def _after_prefix(col: Column, prefix: str) -> Column:
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def campaigns_from_classes(classes: DataFrame, definitions: DataFrame, regex: str) -> DataFrame:
    """One campaign per (definition, class whose URN matches ``regex``, case-sensitive).

    URN: 'urn:campaign:' + the class URN after 'urn:class:' + ':' + the definition name without spaces, lower-cased.
    Name: the definition name + ' ' + the class name after its first space. A class name without a space is returned
    with status 'rejected' and NULL campaign fields.
    """
    chosen = classes.filter(F.col("urn").rlike(regex)).select(
        F.col("id").alias("class_id"), F.col("urn").alias("class_urn"), F.col("name").alias("class_name")
    )
    id_cols = [c for c in definitions.columns if c == "definition_id"]
    pairs = chosen.crossJoin(definitions.select(*id_cols, F.col("name").alias("definition")))
    space = F.instr(F.col("class_name"), " ")
    ok = space > 0
    urn = F.concat(
        F.lit("urn:campaign:"),
        _after_prefix(F.col("class_urn"), "urn:class:"),
        F.lit(":"),
        F.lower(F.replace(F.col("definition"), F.lit(" "), F.lit(""))),
    )
    name = F.concat(F.col("definition"), F.lit(" "), F.substring(F.col("class_name"), space + 1, 1 << 30))
    extra = [c for c in pairs.columns if c == "definition_id"]
    return pairs.select(
        *extra,
        "class_id",
        F.when(ok, urn).alias("campaign_urn"),
        F.when(ok, name).alias("campaign_name"),
        F.when(ok, F.lit("running")).alias("running_state"),
        F.when(ok, F.lit("shared")).alias("privacy_state"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
    )


def campaigns_from_urns(class_list: DataFrame, name: str, urn_subject: str) -> DataFrame:
    """One campaign per class-list URN: its first 'class' becomes 'campaign' and ':<urn_subject>' is appended; the
    name is '<name> <Period> <Teacher> <year> <Semester>' from fields 9, 7, 4 and 5, first letters upper-cased."""
    urn = F.col("urn")
    sep = F.lit(":")

    def field(n: int) -> Column:
        return F.split_part(urn, sep, F.lit(n))

    return class_list.select(
        urn.alias("class_urn"),
        F.concat(F.regexp_replace(urn, r"^(.*?)class", "$1campaign"), F.lit(":" + urn_subject)).alias("campaign_urn"),
        F.concat_ws(
            " ", F.lit(name), first_upper(field(9)), first_upper(field(7)), field(4), first_upper(field(5))
        ).alias("campaign_name"),
        F.lit("running").alias("running_state"),
        F.lit("shared").alias("privacy_state"),
    )


def attach_campaigns(targets: DataFrame, definitions: DataFrame) -> DataFrame:
    """Every definition for each (class_urn, prefix) target: URN '<prefix>:<name>' (case kept), name as given."""
    return (
        targets.select("class_urn", "prefix")
        .crossJoin(definitions.select(F.col("name").alias("definition")))
        .select(
            "class_urn",
            "definition",
            F.concat(F.col("prefix"), F.lit(":"), F.col("definition")).alias("campaign_urn"),
            F.col("definition").alias("campaign_name"),
            F.lit("running").alias("running_state"),
            F.lit("shared").alias("privacy_state"),
        )
    )


def sequential_accounts(requests: DataFrame, default_class: str = "urn:class:public") -> DataFrame:
    """Expand account requests (base, count[, start][, class_urn][, separator]) into usernames
    base + separator + number, numbers start..start+count-1 zero-padded to the digit count of ``count`` (never
    truncated). ``start`` defaults to 0, ``class_urn`` to the public class and ``separator`` to ''. A count of 0
    gives no rows."""
    cols = set(requests.columns)
    start = F.col("start").cast("long") if "start" in cols else F.lit(0).cast("long")
    class_urn = F.coalesce(F.col("class_urn"), F.lit(default_class)) if "class_urn" in cols else F.lit(default_class)
    separator = F.coalesce(F.col("separator"), F.lit("")) if "separator" in cols else F.lit("")
    n = F.col("count").cast("long")
    numbers = F.when(n > 0, F.sequence(start, start + n - 1)).otherwise(F.array().cast("array<bigint>"))
    width = F.length(n.cast("string"))
    expanded = requests.select(
        F.concat(F.col("base"), separator).alias("_prefix"),
        class_urn.alias("class_urn"),
        width.alias("_w"),
        F.explode(numbers).alias("_n"),
    )
    return expanded.select(
        F.concat(F.col("_prefix"), zero_pad(F.col("_n"), F.col("_w"))).alias("username"),
        "class_urn",
        F.lit("restricted").alias("role"),
        F.lit(True).alias("enabled"),
        F.lit(True).alias("new_account"),
        F.lit(False).alias("admin"),
    )


def _permutation(seed: int, modulus: int) -> tuple[int, int]:
    """Seed-derived (a, b) of the affine permutation x -> (a*x + b) mod modulus, with a coprime to 10^k."""
    digest = hashlib.sha256(f"campuspulse:{seed}".encode()).digest()
    a = int.from_bytes(digest[:8], "big") % modulus
    b = int.from_bytes(digest[8:16], "big") % modulus
    while a % 2 == 0 or a % 5 == 0 or a == 0:
        a = (a + 1) % modulus
    return a, b


def allocate_usernames(
    rows: DataFrame,
    key_cols: Sequence[str],
    taken: DataFrame,
    base: str,
    width: int,
    seed: int,
) -> DataFrame:
    """Give each row a distinct username ``base`` + ``width`` digits that is not in ``taken`` (column username).

    Rows are ranked by a seeded hash of ``key_cols`` (ties by the values themselves), so names do not depend on the
    partitioning. Rank r maps to number (a*r + b) mod 10^width, a seeded permutation, hence distinct. Rows whose name
    is taken move to fresh ranks after all used ones, round by round, until none collides; each round is checkpointed.
    Raises before allocating when fewer free names remain than rows.
    """
    if not 1 <= width <= 9:
        raise ValueError("width must be between 1 and 9 digits")
    modulus = 10**width
    a, b = _permutation(seed, modulus)
    keys = [F.col(c) for c in key_cols]
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *keys))
    ranked = number_rows(hashed, [F.col("_h").asc(), *[k.asc_nulls_first() for k in keys]], "_rank")
    pattern = "^" + "".join("\\" + ch if not ch.isalnum() else ch for ch in base) + f"[0-9]{{{width}}}$"
    taken_numbers = (
        taken.select("username")
        .filter(F.col("username").rlike(pattern))
        .select(F.substring(F.col("username"), len(base) + 1, width).cast("long").alias("_num"))
        .distinct()
    )
    total = ranked.count()
    free = modulus - taken_numbers.count()
    if total > free:
        raise ValueError(f"only {free} unused names of the form {base}{'#' * width} remain for {total} rows")
    pending = ranked.withColumn("_idx", F.col("_rank").cast("long") - 1)
    next_index = total
    done = []
    while True:
        cand = pending.withColumn("_num", F.pmod(F.lit(a) * F.col("_idx") + F.lit(b), F.lit(modulus)))
        done.append(cand.join(taken_numbers, "_num", "left_anti"))
        clashing = cand.join(taken_numbers, "_num", "left_semi").drop("_num", "_idx").checkpoint()
        n_clash = clashing.count()
        if n_clash == 0:
            break
        renumbered = number_rows(clashing, [F.col("_rank").asc()], "_r")
        pending = renumbered.withColumn("_idx", F.lit(next_index) + F.col("_r").cast("long") - 1).drop("_r")
        next_index += n_clash
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.withColumn("username", F.concat(F.lit(base), zero_pad(F.col("_num"), width))).drop(
        "_h", "_rank", "_idx", "_num"
    )


def student_accounts(
    roster: DataFrame,
    taken: DataFrame,
    class_urn: str,
    base: str = "lausd-",
    width: int = 5,
    organization: str = "campus",
    seed: int = 0,
) -> DataFrame:
    """Student accounts from a (first_name, last_name, email) roster: a random unused username, a seeded personal
    id in 0..99999, a fixed organisation and restricted membership in ``class_urn``."""
    cols = ["first_name", "last_name", "email"]
    named = allocate_usernames(roster.select(*cols), cols, taken, base, width, seed)
    return named.select(
        *cols,
        "username",
        F.pmod(F.xxhash64(F.lit(seed), F.lit("personal_id"), *[F.col(c) for c in cols], F.col("username")), F.lit(100_000))
        .cast("int")
        .alias("personal_id"),
        F.lit(organization).alias("organization"),
        F.lit(class_urn).alias("class_urn"),
        F.lit("restricted").alias("role"),
    )


def teacher_accounts(
    roster: DataFrame, taken: DataFrame, class_urn: str, base: str = "lausd-", width: int = 5, seed: int = 0
) -> DataFrame:
    """Teacher accounts from an (employee_id, first_name, last_name, email, school_name) roster: random unused
    usernames, the roster id as personal id and the school as organisation, with class-creation and user-setup
    privileges. Membership in ``class_urn`` is restricted."""
    cols = ["employee_id", "first_name", "last_name", "email", "school_name"]
    named = allocate_usernames(roster.select(*cols), cols, taken, base, width, seed)
    return named.select(
        "employee_id",
        "first_name",
        "last_name",
        "email",
        "username",
        F.col("employee_id").alias("personal_id"),
        F.col("school_name").alias("organization"),
        F.lit(True).alias("class_creation_privilege"),
        F.lit(True).alias("user_setup_privilege"),
        F.lit("restricted").alias("role"),
    )


SHEET_LAYOUTS = {
    "username,password": ("username", "password"),
    "class,user,pass": ("class_urn", "username", "password"),
    "first_name,last_name,email,username,password": ("first_name", "last_name", "email", "username", "password"),
}


def account_sheet_lines(accounts: DataFrame, layout: str) -> DataFrame:
    """The lines of an account sheet: line 0 is the header, then one CSV line per account in username order."""
    cols = SHEET_LAYOUTS[layout]
    body = accounts.select(F.col("username").alias("_sort"), csv_line(*[F.col(c) for c in cols]).alias("line"))
    numbered = number_rows(body, [F.col("_sort").asc(), F.col("line").asc()], "_n")
    header = accounts.sparkSession.createDataFrame([(0, layout)], "line_no long, line string")
    return header.unionByName(numbered.select(F.col("_n").cast("long").alias("line_no"), "line"))


def write_account_sheet(lines: DataFrame, path: str) -> None:
    """Write the sheet as one text file (header first, then accounts in line order) to a new folder. The sort is
    distributed; only the final write streams the sorted partitions through one task, in order."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("errorifexists").text(path)


def account_sheet(accounts: DataFrame, layout: str, path: str) -> DataFrame:
    """Write created accounts as a one-file CSV sheet with the header of ``layout`` to a new folder ``path``;
    returns the sheet's lines (line_no, line)."""
    lines = account_sheet_lines(accounts, layout)
    write_account_sheet(lines, path)
    return lines
