"""Synthetic load-test tables, sized to match a dataset's ``user_accounts`` table."""

from pyspark.sql import DataFrame, SparkSession

from latchwork.plans.scratch import materialize
from latchwork.sources.tables import Tables
from latchwork.synthetic.population import make_logins, make_users


def synth_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate one synthetic user per account and return the materialized table."""
    num_users = Tables(spark, sf_dir).read("user_accounts").count()
    return materialize(make_users(spark, num_users), "users")


def synth_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate synthetic logins for every account and return the materialized table."""
    return materialize(
        make_logins(Tables(spark, sf_dir).read("user_accounts")), "logins"
    )
