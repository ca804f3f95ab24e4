"""Searching customers for many texts at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelake.operators.customers import full_name

PIECE_LETTERS = 3


def _pieces(text: Column, size: Column) -> Column:
    """All distinct runs of ``size`` letters in a text; none if it is shorter or NULL."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    return F.coalesce(F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, size))), F.array().cast("array<string>"))


def search_customers(customers: DataFrame, texts: DataFrame) -> DataFrame:
    """``text, customer_id`` for every customer whose full name or email contains a text, ignoring case.

    The answer for each text is that of ``customer_search``. ``texts`` has a column ``text``;
    repeated texts are searched once and NULL finds nobody. An index from runs of three letters
    to customers replaces a pass over all customers per text: a text is looked up by the rarest
    run in it, and only the customers found there are compared in full. A shorter text is
    looked up whole.
    """
    searches = texts.select("text").where(F.col("text").isNotNull()).distinct().withColumn("needle", F.lower("text"))
    searches = searches.withColumn("size", F.least(F.length("needle"), F.lit(PIECE_LETTERS)))
    sizes = [row["size"] for row in searches.select("size").distinct().collect()]  # at most four
    people = customers.select(F.col("id").alias("customer_id"), F.lower(full_name(F.col("first_name"), F.col("last_name"))).alias("name"),
                              F.lower("email").alias("mail"))
    pieces = F.array_distinct(F.flatten(F.array(*(_pieces(place, F.lit(size)) for size in sizes for place in (F.col("name"), F.col("mail")))))
                              ) if sizes else F.array().cast("array<string>")
    index = people.select("customer_id", F.explode(pieces).alias("piece"))
    looked_up = searches.select("text", F.explode(_pieces(F.col("needle"), F.col("size"))).alias("piece"))
    holders = index.join(looked_up.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count("*").alias("holders"))
    rarest = (looked_up.join(holders, "piece", "left").groupBy("text")
              .agg(F.min(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "piece")).getField("piece").alias("piece")))
    needle = F.lower("text")
    found = F.contains("name", needle) | F.coalesce(F.contains("mail", needle), F.lit(False))
    return rarest.join(index, "piece").join(people, "customer_id").where(found).select("text", "customer_id")


def known_signups(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """``seq, name, customers, first_customer_id``: who of the stored customers already bears a sign-up's full name.

    One row per sign-up that can be read and gives both names. The shop's staff look here
    before they open a second account for somebody.
    """
    name = F.concat_ws(" ", F.trim("first_name"), F.trim("last_name"))
    named = signups.where(F.col("parsed") & (F.trim("first_name") != "") & (F.trim("last_name") != "")).select("seq", name.alias("name"))
    found = (search_customers(customers, named.select(F.col("name").alias("text"))).groupBy(F.col("text").alias("name"))
             .agg(F.count("*").alias("customers"), F.min("customer_id").alias("first_customer_id")))
    return named.join(found, "name", "left").select("seq", "name", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                                                    "first_customer_id")


# Reference SQL (DuckDB).
KNOWN_SIGNUPS_SQL = """
WITH r AS (SELECT DISTINCT seq, body FROM api_requests WHERE kind = 'customer_change' AND json_valid(body)),
s AS (SELECT seq, trim(body ->> 'nome') AS first_name, trim(body ->> 'sobrenome') AS last_name
      FROM r WHERE json_type(body) = 'OBJECT' AND contains(body, '"insert"')),
n AS (SELECT seq, first_name || ' ' || last_name AS name FROM s WHERE first_name <> '' AND last_name <> ''),
c AS (SELECT id, lower(COALESCE(first_name, '') || ' ' || COALESCE(last_name, '')) AS name, lower(email) AS email FROM customers),
f AS (SELECT t.name, count(*) AS customers, min(c.id) AS first_customer_id
      FROM (SELECT DISTINCT name FROM n) t
      JOIN c ON contains(c.name, lower(t.name)) OR COALESCE(contains(c.email, lower(t.name)), false)
      GROUP BY t.name)
SELECT n.seq, n.name, COALESCE(f.customers, 0) AS customers, f.first_customer_id FROM n LEFT JOIN f ON f.name = n.name
"""
