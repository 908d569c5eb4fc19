"""Identity resolution: link accounts that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, translate, trim

from changelake.operators.components import connected_components
from changelake.operators.lookup import lookup_join
from changelake.sources.dataset import read_table
from changelake.tables import USERS


def group_linked_accounts(users_log: DataFrame) -> DataFrame:
    """Return each user with the minimum user id and size of their connected component of shared emails.

    Historical versions and deletes are included. Emails are normalized by trimming spaces and lowercasing
    ASCII letters. Users who share an email are linked to the one with the lowest id rather than pairwise.
    """
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    user_emails = users_log.select("user_id", normalized_email.alias("email")).filter(
        "user_id is not null and email <> ''"
    )
    shared_emails = (
        user_emails.groupBy("email")
        .agg(
            F.min("user_id").alias("first_holder"),
            F.max("user_id").alias("last_holder"),
        )
        .filter("first_holder < last_holder")
    )
    edges = lookup_join(user_emails, shared_emails, "email").select(
        "user_id", "first_holder"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    users = users_log.select("user_id").dropna().distinct()
    return users.join(
        lookup_join(components, groups, "component"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared an email, directly or transitively."""
    return group_linked_accounts(read_table(spark, data_dir, USERS.log))
