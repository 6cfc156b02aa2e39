"""Column expressions for account and repository names."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, right, stack, substring_index, trim


def clean_name(name: Column) -> Column:
    """Lowercase a name and trim spaces. Tabs and non-breaking spaces are preserved."""
    return lower(trim(name))


def is_app_account(login: Column) -> Column:
    """Check whether a login has the ``[bot]`` suffix of app accounts (case-insensitive)."""
    return right(login, lit(5)).rlike(r"(?i)\[bot\]")


def owner_of(repo_name: Column) -> Column:
    """Extract the owner: the text before the first slash, or the full name if there is none."""
    return substring_index(repo_name, "/", 1)


def dimension_keys(actor_login: Column, repo_name: Column) -> Column:
    """Return a generator that unpivots an event into two (``dimension``, ``key_value``) rows."""
    pairs = (lit("actor"), actor_login, lit("repo"), repo_name)
    return stack(lit(2), *pairs).alias("dimension", "key_value")
