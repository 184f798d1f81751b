"""Taking in a school's staff: from the roster file to accounts, class memberships and the sheet that is handed out."""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuspulse.operators.provisioning import account_sheet, teacher_accounts
from campuspulse.plans.output import write_table
from campuspulse.session import checkpoint_root, work_folder
from campuspulse.sources.files import roster_scan

SHEET = "first_name,last_name,email,username,password"


@F.pandas_udf(T.StringType())
def _password(username: pd.Series) -> pd.Series:
    """A new random password for each account."""
    return pd.Series([secrets.token_urlsafe(12) for _ in username])


def staff_onboarding(
    spark: SparkSession, roster: str, users: DataFrame, class_urn: str = "urn:class:public", width: int = 8, seed: int = 0, out: str | None = None
) -> DataFrame:
    """Create an account for every line of the teacher roster file ``roster`` and add it to a class.

    Usernames are 'lausd-' and ``width`` digits that no account in ``users`` has. Under ``out`` this writes ``accounts``, with the
    privileges to create classes and set up users, ``memberships``, and ``sheet``, a CSV file with the passwords. The accounts
    are written first and everything else is read from them, so all three agree.
    """
    checkpoint_root(spark)
    folder = work_folder(spark, "staff_onboarding", out)
    created = teacher_accounts(roster_scan(spark, roster, "teacher"), users, class_urn, "lausd-", width, seed)
    new = created.withColumn("class_urn", F.lit(class_urn)).withColumn("password", _password.asNondeterministic()("username"))
    accounts = write_table(new, f"{folder}/accounts")
    write_table(accounts.select("username", "class_urn", "role"), f"{folder}/memberships")
    account_sheet(accounts, SHEET, f"{folder}/sheet")
    return accounts.select("personal_id", "first_name", "last_name", "email", "organization", "username", "class_urn", "role")
