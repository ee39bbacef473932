"""Find accounts that belong to one person despite typing differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.session import cut_lineage


def smallest_linked(links: DataFrame) -> DataFrame:
    """`node` and the smallest `root` that links (`a`, `b`) lead to, for every linked node.

    In each round a node takes the smallest root among its neighbours and the root of
    its own root, so long chains shorten quickly. Every round is checkpointed.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        up = roots.select(F.col("node").alias("root"), F.col("root").alias("up"))
        stepped = roots.join(near, "node").join(up, "root", "left").select("node", F.least("root", "near", "up").alias("new"), "root")
        stepped = cut_lineage(stepped)
        roots = stepped.select("node", F.col("new").alias("root"))
        if stepped.where("new <> root").isEmpty():
            return roots


def _clean(text: str) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(text), "\\s+", " "))
    return F.when(plain != "", plain)


def _name_links(accounts: DataFrame) -> DataFrame:
    """Links between accounts that share a contact and whose names differ by one typing
    error at most. Two such names are equal, or one of each with a letter left out is."""
    contact = F.explode(F.array(F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")), F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")))).alias("contact")
    named = accounts.select("account_id", "name", contact).where("contact.value IS NOT NULL")
    # Accounts of one name and contact are linked to their first; only names are compared.
    names = named.groupBy("contact", "name").agg(F.min("account_id").alias("first"))
    same = named.join(names, ["contact", "name"]).select(F.col("account_id").alias("a"), F.col("first").alias("b"))
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = names.select("contact", "name", "first", F.explode(F.array_distinct(F.concat(F.array("name"), F.when(F.length("name") > 0, shorter).otherwise(F.array().cast("array<string>"))))).alias("form"))
    other = forms.select("contact", "form", F.col("name").alias("name_b"), F.col("first").alias("b"))
    close = forms.join(other, ["contact", "form"]).where((F.col("name") < F.col("name_b")) & (F.levenshtein("name", "name_b") <= 1))
    return same.union(close.select(F.col("first").alias("a"), "b"))


def linked_accounts(accounts: DataFrame) -> DataFrame:
    """The person behind each account: the smallest `account_id` linked to it, and how
    many accounts that person has.

    Accounts are linked by the same driving licence, or by the same email or phone
    number if their names differ by one character at most. Case, padding and repeated
    spaces do not count; missing values link nothing.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    name = F.concat_ws(" ", F.coalesce(_clean("first_name"), F.lit("")), F.coalesce(_clean("last_name"), F.lit("")))
    clean = cut_lineage(accounts.select("account_id", _clean("driver_license_number").alias("licence"), _clean("email").alias("email"), F.when(digits != "", digits).alias("phone"), name.alias("name")))
    licences = clean.where("licence IS NOT NULL").groupBy("licence").agg(F.min("account_id").alias("b"))
    by_licence = clean.join(licences, "licence").select(F.col("account_id").alias("a"), "b")
    roots = smallest_linked(by_licence.union(_name_links(clean)))
    people = clean.select("account_id").join(roots, F.col("account_id") == F.col("node"), "left").select("account_id", F.coalesce("root", "account_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(sizes, "person_id").select("account_id", "person_id", "accounts")
