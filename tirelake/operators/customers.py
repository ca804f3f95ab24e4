"""Customer listings, account checks and CPF data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelake.functions.cpf import cpf_digits, cpf_mask, cpf_status
from tirelake.functions.ordering import global_position, partition_position
from tirelake.functions.text import strip_blanks


def full_name(first: Column, last: Column) -> Column:
    """``first last`` with a NULL part read as empty text (no trimming)."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def customer_directory(customers: DataFrame) -> DataFrame:
    """All customers with full name and status label, ordered by first name."""
    df = global_position(customers, [F.col("first_name").asc_nulls_last(), F.col("id")]).withColumn(
        "position", F.col("position").cast("int"))
    return df.select(
        "position", F.col("id").alias("customer_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "email",
        F.when(F.col("active"), F.lit("Ativo")).otherwise(F.lit("Inativo"))
        .alias("status_label"))


def customer_search(customers: DataFrame, text: str | None = "silva") -> DataFrame:
    """Customers whose full name or email contains ``text``, ignoring case."""
    df = customers
    if text:
        needle = F.lower(F.lit(text))
        hit = (F.lower(full_name(F.col("first_name"), F.col("last_name"))).contains(needle)
               | F.coalesce(F.lower(F.col("email")).contains(needle), F.lit(False)))
        df = df.where(hit)
    return df.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email",
                     "active")


def customer_addresses(addresses: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Each customer's addresses in creation (id) order."""
    df = addresses
    if customer_id is not None:
        df = df.where(F.col("customer_id") == F.lit(customer_id))
    return df.select(
        "customer_id", F.col("id").alias("address_id"),
        partition_position(["customer_id"], [F.col("id")]).alias("position"),
        "recipient", "kind", "street", "number", "complement", "district", "city", "state",
        "postal_code")


def _primary_first() -> list[Column]:
    return [F.col("is_primary").desc_nulls_last(), F.col("created_at").asc_nulls_last(),
            F.col("id")]


def _owned(rows: DataFrame, customer_id: int | None) -> DataFrame:
    return rows if customer_id is None else rows.where(F.col("customer_id") == customer_id)


def customer_cards(cards: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Saved cards of one or all customers, primary first then oldest; the token is never selected."""
    return _owned(cards, customer_id).select(
        "customer_id", F.col("id").alias("card_id"),
        partition_position(["customer_id"], _primary_first()).alias("position"),
        "network", "holder", "last4", "is_primary", "created_at")


def customer_vehicles(vehicles: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Vehicles of one or all customers, primary first then oldest."""
    return _owned(vehicles, customer_id).select(
        "customer_id", F.col("id").alias("vehicle_id"),
        partition_position(["customer_id"], _primary_first()).alias("position"),
        "make", "model", "year", "version", "is_primary")


def account_status_check(account_checks: DataFrame, customers: DataFrame) -> DataFrame:
    """Classify each login email as missing, unknown, inactive or active.

    ``account_checks`` is the typed ``account_check`` request table.  The email
    must equal a stored email exactly; among equal emails the lowest id wins
    (chosen by a partial aggregation, so a shared email stays cheap).
    """
    by_email = (customers.where(F.col("email").isNotNull()).groupBy("email")
                .agg(F.min(F.struct("id", "active")).alias("m")))
    missing = ~F.col("parsed") | F.col("email").isNull() | (F.col("email") == "")
    joined = account_checks.join(by_email, "email", "left")
    outcome = (F.when(missing, F.lit("missing")).when(F.col("m").isNull(), F.lit("unknown"))
               .when(~F.coalesce(F.col("m.active"), F.lit(False)), F.lit("inactive"))
               .otherwise(F.lit("active")))
    return joined.select("seq", outcome.alias("outcome"),
                         F.when(~missing, F.col("m.id")).alias("customer_id"))


def cpf_audit(customers: DataFrame) -> DataFrame:
    """Classify every stored CPF: valid, wrong_length, repeated_digit, bad_check_digit."""
    digits = cpf_digits(F.col("cpf"))
    return customers.select(F.col("id").alias("customer_id"), digits.alias("digits"),
                            cpf_status(digits).alias("status"))


def cpf_standardize(customers: DataFrame) -> DataFrame:
    """Each stored CPF with its masked form."""
    return customers.select(F.col("id").alias("customer_id"), "cpf",
                            cpf_mask(F.col("cpf")).alias("masked"))


def standardized_customers(customers: DataFrame) -> DataFrame:
    """The customers table with ``cpf`` replaced by its masked form."""
    return customers.withColumn("cpf", cpf_mask(F.col("cpf")))


def signup_screening(signups: DataFrame) -> DataFrame:
    """Screen sign-ups as the registration form does.

    Names and email are trimmed; a missing field is rejected before the CPF
    is checked.  ``signups`` is the typed ``customer_change`` table restricted
    to inserts (malformed ones included).
    """
    first = strip_blanks(F.col("first_name"))
    last = strip_blanks(F.col("last_name"))
    email = strip_blanks(F.col("email"))

    def empty(c: Column) -> Column:
        return c.isNull() | (c == "")

    reason = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(empty(first) | empty(last) | empty(strip_blanks(F.col("cpf"))) | empty(email),
                    F.lit("missing_field"))
              .when(cpf_status(cpf_digits(F.col("cpf"))) != "valid", F.lit("invalid_cpf")))
    return signups.select("seq", reason.isNull().alias("accepted"), reason.alias("reason"),
                          first.alias("first_name"), last.alias("last_name"),
                          email.alias("email"), cpf_mask(F.col("cpf")).alias("cpf_masked"))


# Reference SQL (DuckDB) for the customer queries with default parameters.
CUSTOMER_DIRECTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_name ASC NULLS LAST, id) AS INTEGER) AS position,
       id AS customer_id,
       COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') AS full_name, email,
       CASE WHEN active THEN 'Ativo' ELSE 'Inativo' END AS status_label
FROM customers
"""

CUSTOMER_SEARCH_SILVA_SQL = """
SELECT id AS customer_id, first_name, last_name, email, active
FROM customers
WHERE contains(lower(COALESCE(first_name, '') || ' ' || COALESCE(last_name, '')), 'silva')
   OR COALESCE(contains(lower(email), 'silva'), false)
"""

CUSTOMER_ADDRESSES_SQL = """
SELECT customer_id, id AS address_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY id) AS INTEGER) AS position,
       recipient, kind, street, number, complement, district, city, state, postal_code
FROM addresses
"""

CUSTOMER_CARDS_SQL = """
SELECT customer_id, id AS card_id,
       CAST(row_number() OVER (PARTITION BY customer_id
            ORDER BY is_primary DESC NULLS LAST, created_at ASC NULLS LAST, id) AS INTEGER)
         AS position,
       network, holder, last4, is_primary, created_at
FROM cards
"""

CUSTOMER_VEHICLES_SQL = """
SELECT customer_id, id AS vehicle_id,
       CAST(row_number() OVER (PARTITION BY customer_id
            ORDER BY is_primary DESC NULLS LAST, created_at ASC NULLS LAST, id) AS INTEGER)
         AS position,
       make, model, year, version, is_primary
FROM vehicles
"""

_CPF_DIGITS = "regexp_replace(COALESCE(cpf, ''), '[^0-9]', '', 'g')"

CPF_AUDIT_SQL = f"""
WITH d AS (SELECT id, {_CPF_DIGITS} AS digits FROM customers),
w AS (
  SELECT id, digits,
         CASE WHEN length(digits) = 11 THEN
           (10 * (CAST(digits[1] AS INT) * 10 + CAST(digits[2] AS INT) * 9
                  + CAST(digits[3] AS INT) * 8 + CAST(digits[4] AS INT) * 7
                  + CAST(digits[5] AS INT) * 6 + CAST(digits[6] AS INT) * 5
                  + CAST(digits[7] AS INT) * 4 + CAST(digits[8] AS INT) * 3
                  + CAST(digits[9] AS INT) * 2)) % 11 END AS c1,
         CASE WHEN length(digits) = 11 THEN
           (10 * (CAST(digits[1] AS INT) * 11 + CAST(digits[2] AS INT) * 10
                  + CAST(digits[3] AS INT) * 9 + CAST(digits[4] AS INT) * 8
                  + CAST(digits[5] AS INT) * 7 + CAST(digits[6] AS INT) * 6
                  + CAST(digits[7] AS INT) * 5 + CAST(digits[8] AS INT) * 4
                  + CAST(digits[9] AS INT) * 3 + CAST(digits[10] AS INT) * 2)) % 11 END AS c2
  FROM d)
SELECT id AS customer_id, digits,
       CASE WHEN length(digits) <> 11 THEN 'wrong_length'
            WHEN digits = repeat(digits[1], 11) THEN 'repeated_digit'
            WHEN CAST(digits[10] AS INT) <> (CASE WHEN c1 = 10 THEN 0 ELSE c1 END)
              OR CAST(digits[11] AS INT) <> (CASE WHEN c2 = 10 THEN 0 ELSE c2 END)
              THEN 'bad_check_digit'
            ELSE 'valid' END AS status
FROM w
"""

CPF_STANDARDIZE_SQL = f"""
WITH d AS (SELECT id, cpf, substr({_CPF_DIGITS}, 1, 11) AS x FROM customers)
SELECT id AS customer_id, cpf,
       CASE WHEN cpf IS NULL THEN NULL
            WHEN length(x) <= 3 THEN x
            WHEN length(x) <= 6 THEN substr(x, 1, 3) || '.' || substr(x, 4)
            WHEN length(x) <= 9 THEN substr(x, 1, 3) || '.' || substr(x, 4, 3) || '.'
                                     || substr(x, 7)
            ELSE substr(x, 1, 3) || '.' || substr(x, 4, 3) || '.' || substr(x, 7, 3) || '-'
                 || substr(x, 10) END AS masked
FROM d
"""

ACCOUNT_STATUS_CHECK_SQL = """
WITH r AS (SELECT DISTINCT seq, body FROM api_requests WHERE kind = 'account_check'),
v AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS vb FROM r),
o AS (SELECT seq, CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS jb FROM v),
p AS (SELECT seq, jb ->> 'email' AS email, jb IS NOT NULL AS ok FROM o),
m AS (SELECT email, arg_min(id, id) AS id, arg_min(active, id) AS active
      FROM customers WHERE email IS NOT NULL GROUP BY email)
SELECT p.seq,
       CASE WHEN NOT COALESCE(p.ok, false) OR p.email IS NULL OR p.email = '' THEN 'missing'
            WHEN m.id IS NULL THEN 'unknown'
            WHEN NOT COALESCE(m.active, false) THEN 'inactive'
            ELSE 'active' END AS outcome,
       CASE WHEN COALESCE(p.ok, false) AND p.email <> '' THEN m.id END AS customer_id
FROM p LEFT JOIN m ON m.email = p.email
"""
