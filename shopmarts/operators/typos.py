"""Accounts whose email addresses differ by one typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.text import email_key


def misspelled_accounts(users: DataFrame) -> DataFrame:
    """All pairs of addresses that one inserted, deleted, replaced or swapped character tells apart.

    Leaving out one character in turn gives an address as many shortened
    forms as it has characters.  Two addresses one error apart share a form:
    left out at the same place if a character was replaced, at neighbouring
    places if two were swapped, and if one was added, the shorter address is
    itself a form of the longer.  Joining the forms' hashes finds exactly
    those pairs; no address is compared with others that are not close.
    The forms are many times as large as the addresses, which Spark's estimate
    does not see, so the join is told never to broadcast them.
    """
    addresses = (
        users.select(email_key("email").alias("email"), "user_id").filter("email is not null").groupBy("email").agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("accounts"))
    )
    rest = lambda at: F.concat(F.substring("email", F.lit(1), at - 1), F.substring("email", at + 1, F.length("email")))
    form = lambda at: F.struct(at.alias("at"), F.when(at == 0, F.xxhash64("email")).otherwise(F.xxhash64(rest(at))).alias("hash"), F.when(at > 0, F.substring("email", at, F.lit(1))).alias("left_out"))
    forms = addresses.select("email", "user_id", "accounts", F.explode(F.transform(F.sequence(F.lit(0), F.length("email")), form)).alias("f"))
    a = forms.select(F.col("f.hash").alias("hash"), F.struct("email", "user_id", "accounts", "f.at", "f.left_out").alias("a"))
    b = a.withColumnRenamed("a", "b")
    replaced = (F.col("a.at") == F.col("b.at")) & (F.col("a.at") > 0)
    added = (F.col("a.at") == 0) != (F.col("b.at") == 0)
    swapped = (F.col("a.at") > 0) & (F.col("b.at") > 0) & (F.abs(F.col("a.at") - F.col("b.at")) == 1) & (F.col("a.left_out") == F.col("b.left_out"))
    # The distance guards against equal hashes of different forms.
    close = F.levenshtein("a.email", "b.email") <= F.when(swapped, 2).otherwise(1)
    pairs = a.hint("merge").join(b.hint("merge"), "hash").filter((F.col("a.user_id") < F.col("b.user_id")) & (replaced | added | swapped) & close)
    columns = ("user_id", "email", "accounts")
    names = [F.col(f"{side}.{c}").alias(f"{'user' if c == 'user_id' else c}_{side}") for c in columns for side in "ab"]
    return pairs.select(names).distinct()
