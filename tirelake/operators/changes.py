"""Bulk catalog and customer changes, applied as if one by one in ``seq`` order.

Activation flags and product updates are last-write-wins, so one grouped
``max_by`` per key settles them.  Inserts compete for unique keys (SKU and
EAN; CPF and email) and go through :mod:`tirelake.operators.arrival`.
Customer updates may both take and free an email, which
:func:`settle_customer_identities` handles.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelake.functions.ordering import global_position
from tirelake.functions.scan import prefix_sums
from tirelake.operators.arrival import settle_in_arrival_order
from tirelake.session import checkpoint_root, discard, materialize

log = logging.getLogger(__name__)

PRODUCT_UPDATE_COLUMNS = ["brand", "model", "width", "profile", "rim", "load_index",
                          "speed_index", "tread", "cost", "price", "stock", "fuel_grade",
                          "grip_grade", "noise_db", "image_url"]
PRODUCT_COLUMNS = ["id", "brand", "model", "width", "profile", "rim", "load_index",
                   "speed_index", "tread", "dot", "cost", "price", "stock", "sku", "ean",
                   "fuel_grade", "grip_grade", "noise_db", "image_url", "active"]
CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "cpf", "email", "active", "created_at"]


def max_id(df: DataFrame) -> int:
    """Largest stored id (0 for an empty table); a single scalar reaches the driver."""
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def with_new_ids(df: DataFrame, order: list[Column], base: int, name: str = "id") -> DataFrame:
    """Dense ids after ``base`` in a total order, so a rerun gives the same ids."""
    return global_position(df, order, "_pos").withColumn(
        name, (F.lit(base) + F.col("_pos")).cast("bigint")).drop("_pos")


def latest_activation(changes: DataFrame) -> DataFrame:
    """Per target id: final flag from its highest-seq activate/deactivate and the count."""
    acts = changes.where(F.col("parsed") & F.col("op").isin("activate", "deactivate")
                         & F.col("target_id").isNotNull())
    return acts.groupBy("target_id").agg(
        (F.max_by("op", "seq") == "activate").alias("active"),
        F.count(F.lit(1)).alias("requests"))


def set_active(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Existing rows named by activation requests: key, was_active, active, requests."""
    latest = latest_activation(changes).withColumnRenamed("target_id", "id")
    return (table.select("id", F.col("active").alias("was_active"))
            .join(latest, "id", "inner")
            .select(F.col("id").alias(key), "was_active", "active",
                    F.col("requests").cast("bigint")))


def apply_activation(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table with each named row's flag set by its latest activation request."""
    latest = latest_activation(changes).select(F.col("target_id").alias("id"),
                                               F.col("active").alias("_active"))
    return (table.join(latest, "id", "left")
            .withColumn("active", F.coalesce(F.col("_active"), F.col("active")))
            .select(*table.columns))


def update_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Existing products with their highest-seq update applied; one row per product.

    Fifteen columns are overwritten (absent keys become NULL); dot, sku, ean
    and the active flag keep their stored values.
    """
    ups = changes.where(F.col("parsed") & (F.col("op") == "update")
                        & F.col("target_id").isNotNull())
    latest = ups.groupBy("target_id").agg(
        F.max_by(F.struct(*PRODUCT_UPDATE_COLUMNS), "seq").alias("u"))
    return (products.join(latest.withColumnRenamed("target_id", "id"), "id", "inner")
            .select(F.col("id").alias("product_id"),
                    *[F.col(f"u.{c}").alias(c) if c in PRODUCT_UPDATE_COLUMNS else F.col(c)
                      for c in PRODUCT_COLUMNS[1:]]))


def apply_product_updates(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The whole catalog with updates applied (unchanged rows as stored)."""
    updated = update_products(products, changes).withColumnRenamed("product_id", "id")
    return (products.join(updated.select("id"), "id", "left_anti")
            .unionByName(updated.select(*products.columns)))


def _unique_key_claims(reqs: DataFrame, stored: DataFrame,
                       keys: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Claims on unique text keys (``{prefix: column}``); NULL claims nothing.

    Returns (claims, stored_taken): a claim on a value some stored row holds
    has capacity 0, so it can never fit.
    """
    claims = None
    for prefix, col in keys.items():
        part = reqs.where(F.col(col).isNotNull()).select(
            "seq", F.concat(F.lit(prefix), F.col(col)).alias("resource"))
        claims = part if claims is None else claims.unionByName(part)
    taken = None
    for prefix, col in keys.items():
        part = stored.where(F.col(col).isNotNull()).select(
            F.concat(F.lit(prefix), F.col(col)).alias("resource")).distinct()
        taken = part if taken is None else taken.unionByName(part)
    taken = taken.distinct().withColumn("_held", F.lit(True))
    claims = (claims.join(taken, "resource", "left")
              .select("seq", "resource", F.lit(1).cast("bigint").alias("need"),
                      F.lit(1).cast("bigint").alias("amount"),
                      F.when(F.col("_held"), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
                      .alias("capacity")))
    return claims, taken


def settle_unique_inserts(inserts: DataFrame, stored: DataFrame,
                          keys: dict[str, str]) -> DataFrame:
    """Insert requests refused as ``duplicate`` when a unique key is already taken.

    Returns seq, accepted, reason (``malformed``, ``duplicate`` or NULL).
    """
    ok = inserts.where(F.col("parsed"))
    claims, _ = _unique_key_claims(ok, stored, keys)
    decided = settle_in_arrival_order(claims, ok.select("seq"))
    reason = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(~F.coalesce(F.col("accepted"), F.lit(False)), F.lit("duplicate")))
    return (inserts.select("seq", "parsed").join(decided, "seq", "left")
            .select("seq", reason.isNull().alias("accepted"), reason.alias("reason")))


def product_inserts(changes: DataFrame) -> DataFrame:
    """Product insert requests (malformed ones included, their op read from raw text)."""
    return changes.where(F.col("op") == "insert").withColumns({
        "stock": F.coalesce(F.col("stock"), F.lit(0)),
        "image_url": F.when(F.col("image_url") != "", F.col("image_url")),
    })


def import_products(products: DataFrame, changes: DataFrame):
    """Insert products in arrival order, refusing a taken SKU or (non-NULL) EAN.

    Returns ``(outcomes, new_products)``.
    """
    inserts = product_inserts(changes)
    decided = settle_unique_inserts(inserts, products, {"s:": "sku", "e:": "ean"})
    outcomes = (inserts.select("seq", "sku", "ean", "stock", "image_url")
                .join(decided, "seq")
                .select("seq", "accepted", "reason", "sku", "ean", "stock", "image_url"))
    accepted = inserts.join(decided.where(F.col("accepted")).select("seq"), "seq")
    new_rows = with_new_ids(accepted, [F.col("seq")], max_id(products)).withColumn(
        "active", F.lit(True)).select(*PRODUCT_COLUMNS)
    return outcomes, products.unionByName(new_rows)


def customer_inserts(changes: DataFrame) -> DataFrame:
    """Customer insert requests, malformed ones included."""
    return changes.where(F.col("op") == "insert")


def import_customers(customers: DataFrame, changes: DataFrame):
    """Insert sign-ups in arrival order, refusing a CPF or email already taken.

    Returns ``(outcomes, new_customers)``.
    """
    inserts = customer_inserts(changes)
    decided = settle_unique_inserts(inserts, customers, {"c:": "cpf", "m:": "email"})
    outcomes = (inserts.select("seq", "cpf", "email").join(decided, "seq")
                .select("seq", "accepted", "reason", "cpf", "email"))
    accepted = inserts.join(decided.where(F.col("accepted")).select("seq"), "seq")
    new_rows = with_new_ids(accepted, [F.col("seq")], max_id(customers)).select(
        "id", "first_name", "last_name", "cpf", "email", F.lit(True).alias("active"),
        F.col("ts").alias("created_at"))
    return outcomes, customers.unionByName(new_rows)


def _holders_at(probe: DataFrame, events: DataFrame, emails: DataFrame,
                who_open: DataFrame) -> DataFrame:
    """Per probe (seq, who, email): is the email held by another customer at that
    moment (``held``), does such a holder have an earlier undecided update
    that might free it (``holder_open``), and is there one that has none (``firm``)?

    Instead of pairing a probe with every holder of its email, holding
    intervals are turned into +1/-1 marks and summed in arrival order per email
    (a sweep line over skew-safe running sums); the probe's own holding, read
    from its customer's timeline, is then subtracted.
    """
    timeline = Window.partitionBy("who").orderBy("since")
    spans = (events.withColumn("until", F.lead("since").over(timeline))
             .where(F.col("email").isNotNull()).join(emails, "email", "left_semi")
             .join(who_open, "who", "left"))
    blocks = F.col("who_open").isNotNull() & (
        F.col("until").isNull() | (F.col("who_open") < F.col("until")))
    ended = F.col("until").isNotNull()

    def mark(df: DataFrame, t: Column, d_all: int, d_blk: int) -> DataFrame:
        return df.select("email", t.cast("bigint").alias("t"),
                         F.lit(d_all).cast("bigint").alias("d_all"),
                         F.lit(d_blk).cast("bigint").alias("d_blk"),
                         F.lit(None).cast("bigint").alias("probe_seq"))

    # Times are doubled so a blocking mark can start just after the holder's own
    # undecided request (2 * seq + 1) and never tie with a probe (2 * seq).
    marks = (mark(spans, F.col("since") * 2, 1, 0)
             .unionByName(mark(spans.where(ended), F.col("until") * 2, -1, 0))
             .unionByName(mark(spans.where(blocks),
                               F.greatest("since", "who_open") * 2 + 1, 0, 1))
             .unionByName(mark(spans.where(blocks & ended), F.col("until") * 2, 0, -1))
             .unionByName(probe.select("email", (F.col("seq") * 2).cast("bigint").alias("t"),
                                       F.lit(0).cast("bigint").alias("d_all"),
                                       F.lit(0).cast("bigint").alias("d_blk"),
                                       F.col("seq").cast("bigint").alias("probe_seq"))))
    swept = prefix_sums(marks, ["email"], "t", {"n_all": F.col("d_all"),
                                                 "n_blk": F.col("d_blk")}, inclusive=False)
    counts = swept.where(F.col("probe_seq").isNotNull()).select(
        F.col("probe_seq").alias("seq"), "n_all", "n_blk")
    own_marks = (events.select("who", F.col("since").cast("bigint").alias("t"), "email",
                               F.lit(True).alias("is_event"),
                               F.lit(None).cast("bigint").alias("probe_seq"))
                 .unionByName(probe.select("who", F.col("seq").cast("bigint").alias("t"),
                                           F.lit(None).cast("string").alias("email"),
                                           F.lit(False).alias("is_event"),
                                           F.col("seq").cast("bigint").alias("probe_seq"))))
    before = Window.partitionBy("who").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    own = (own_marks.withColumn("_cur", F.last(F.when(F.col("is_event"), F.struct("email")),
                                               True).over(before))
           .where(~F.col("is_event"))
           .select(F.col("probe_seq").alias("seq"), F.col("_cur.email").alias("own_email")))
    joined = (probe.join(counts, "seq", "left").join(own, "seq", "left")
              .join(who_open, "who", "left")
              .withColumn("_own", F.coalesce(F.col("own_email") == F.col("email"),
                                             F.lit(False))))
    own_blocks = F.col("_own") & F.coalesce(F.col("who_open") < F.col("seq"), F.lit(False))
    holders = F.coalesce(F.col("n_all"), F.lit(0)) - F.col("_own").cast("bigint")
    may_leave = F.coalesce(F.col("n_blk"), F.lit(0)) - own_blocks.cast("bigint")
    return joined.select("seq", (holders > 0).alias("held"), (may_leave > 0).alias("holder_open"),
                         (holders > may_leave).alias("firm"))


def _contested(stored: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored rows and requests that can matter to undecided requests.

    These are all rows of whoever ever holds or asks for an email or CPF that is still open.
    """
    undecided = requests.where(F.col("state") == "U")
    rows = stored.select("who", "email", "cpf").unionByName(requests.select("who", "email", "cpf"))
    whos = (rows.join(undecided.select("email").distinct(), "email", "left_semi").select("who")
            .unionByName(rows.join(undecided.where("is_insert").select("cpf").distinct(), "cpf", "left_semi").select("who"))
            .unionByName(undecided.select("who")).distinct())
    whos = materialize(whos, "identity-holders")
    # Stored rows without an id may hold an email too.
    near = stored.join(whos, "who", "left_semi").unionByName(stored.where(F.col("who").isNull()).select("who", "email", "cpf", "since"))
    found = (materialize(near.select(*stored.columns), "identity-stored"),
             materialize(requests.join(whos, "who", "left_semi").select(*requests.columns), "identity-decisions"))
    discard(whos)
    return found


def settle_customer_identities(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Decide sign-ups and profile updates that compete for emails (and CPFs).

    ``requests`` has seq, is_insert, who (the customer id for updates), email
    and cpf.  An update by ``who`` is refused when its email is the current
    email of another customer; a sign-up when its email is anyone's current
    email or its CPF is taken.  An accepted update frees the old email.

    A request is decided in a round once nothing earlier and undecided could
    change the answer: no earlier undecided request wants the same email (or,
    for a sign-up, the same CPF), and no current holder of the email has an
    earlier undecided update that might free it.  The earliest undecided
    request always qualifies, so the loop ends.  However many requests want the
    email of a holder with no earlier undecided update, all are refused at once,
    as are all sign-ups with a taken CPF.  Returns seq, accepted.
    """
    spark = customers.sparkSession
    checkpoint_root(spark)
    reqs = requests.select(
        "seq", "is_insert", "email", "cpf",
        F.when(F.col("is_insert"), F.concat(F.lit("n"), F.col("seq").cast("string")))
        .otherwise(F.col("who").cast("string")).alias("who"))
    reqs = materialize(reqs, "identity-requests")
    stored = customers.select(F.col("id").cast("string").alias("who"), "email", "cpf",
                              F.lit(-1).cast("bigint").alias("since"))
    # A request whose email and CPF nobody else ever holds or asks for cannot be
    # refused or delayed: settle it before the rounds.
    email_users = (stored.select("who", "email").unionByName(reqs.select("who", "email"))
                   .where(F.col("email").isNotNull()).groupBy("email")
                   .agg(F.count_distinct("who").alias("_email_users")))
    cpf_users = (stored.select("who", "cpf")
                 .unionByName(reqs.where(F.col("is_insert")).select("who", "cpf"))
                 .where(F.col("cpf").isNotNull()).groupBy("cpf")
                 .agg(F.count_distinct("who").alias("_cpf_users")))
    alone = (F.coalesce(F.col("_email_users"), F.lit(0)) <= 1) & (
        ~F.col("is_insert") | (F.coalesce(F.col("_cpf_users"), F.lit(0)) <= 1))
    first = materialize(
        reqs.join(email_users, "email", "left").join(cpf_users, "cpf", "left")
        .select(*reqs.columns, F.when(alone, F.lit("A")).otherwise(F.lit("U")).alias("state")),
        "identity-decisions")
    rounds = 0
    remaining = first.where(F.col("state") == "U").count()
    if remaining:
        stored, cur = _contested(stored, first)
    while remaining:
        rounds += 1
        accepted = cur.where(F.col("state") == "A")
        undecided = cur.where(F.col("state") == "U")
        wanted_emails = undecided.select("email").where(F.col("email").isNotNull()).distinct()
        wanted_cpfs = (undecided.where(F.col("is_insert")).select("cpf")
                       .where(F.col("cpf").isNotNull()).distinct())
        events = stored.unionByName(accepted.select("who", "email", "cpf",
                                                    F.col("seq").alias("since")))
        probe = undecided.select("seq", "who", "email", "cpf", "is_insert")
        holders = _holders_at(probe.where(F.col("email").isNotNull()), events, wanted_emails,
                              undecided.where(~F.col("is_insert")).groupBy("who").agg(
                                  F.min("seq").alias("who_open")))
        cpf_held = (events.where(F.col("cpf").isNotNull()).join(wanted_cpfs, "cpf", "left_semi")
                    .groupBy("cpf").agg(F.min("since").alias("cpf_since")))
        first_open_email = undecided.where(F.col("email").isNotNull()).groupBy("email").agg(
            F.min("seq").alias("email_open"))
        first_open_cpf = undecided.where(F.col("is_insert") & F.col("cpf").isNotNull()) \
            .groupBy("cpf").agg(F.min("seq").alias("cpf_open"))
        verdict = (probe.join(holders, "seq", "left")
                   .join(first_open_email, "email", "left")
                   .join(first_open_cpf, "cpf", "left")
                   .join(cpf_held, "cpf", "left"))
        blocked = (F.coalesce(F.col("email_open") < F.col("seq"), F.lit(False))
                   | F.coalesce(F.col("holder_open"), F.lit(False))
                   | (F.col("is_insert") & F.coalesce(F.col("cpf_open") < F.col("seq"),
                                                       F.lit(False))))
        cpf_taken = F.col("is_insert") & F.coalesce(F.col("cpf_since") < F.col("seq"), F.lit(False))
        hopeless = F.coalesce(F.col("firm"), F.lit(False)) | cpf_taken
        decided = verdict.select("seq", F.when(hopeless, F.lit("R")).when(blocked, F.lit("U"))
                                 .when(F.coalesce(F.col("held"), F.lit(False)), F.lit("R"))
                                 .otherwise(F.lit("A")).alias("_new"))
        before, cur = cur, materialize(
            cur.join(decided.distinct(), "seq", "left")
            .select(*reqs.columns, F.coalesce("_new", "state").alias("state")), "identity-decisions")
        discard(before)
        left = cur.where(F.col("state") == "U").count()
        if left >= remaining:
            raise RuntimeError("email settlement made no progress; the earliest undecided "
                               "request should always be decidable")
        remaining = left
    log.info("settled email changes in %d rounds", rounds)
    state = first.select("seq", "state")
    if rounds:
        settled = cur.select("seq", F.col("state").alias("_new")).distinct()
        state = materialize(state.join(settled, "seq", "left")
                            .select("seq", F.coalesce("_new", "state").alias("state")), "identity-decisions")
    return state.select("seq", (F.col("state") == "A").alias("accepted"))


def update_customers(customers: DataFrame, changes: DataFrame):
    """Apply profile updates in arrival order, keeping emails unique.

    Returns ``(outcomes, new_customers)``; outcomes are ``malformed``,
    ``not_found``, ``email_taken`` or ``updated``.  The CPF never changes.
    """
    ups = changes.where(F.col("op") == "update")
    known = customers.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    tagged = ups.join(known, "target_id", "left")
    live = tagged.where(F.col("parsed") & F.col("_known"))
    decided = settle_customer_identities(customers, live.select(
        "seq", F.lit(False).alias("is_insert"), F.col("target_id").alias("who"), "email",
        F.lit(None).cast("string").alias("cpf")))
    outcome = (F.when(~F.col("parsed"), F.lit("malformed"))
               .when(F.col("_known").isNull(), F.lit("not_found"))
               .when(~F.col("accepted"), F.lit("email_taken"))
               .otherwise(F.lit("updated")))
    outcomes = (tagged.join(decided, "seq", "left")
                .select("seq", F.col("target_id").alias("customer_id"), outcome.alias("outcome")))
    winners = (live.join(decided.where(F.col("accepted")), "seq")
               .groupBy("target_id").agg(
                   F.max_by(F.struct("first_name", "last_name", "email"), "seq").alias("u")))
    new_customers = (customers.join(winners.withColumnRenamed("target_id", "id"), "id", "left")
                     .withColumns({c: F.when(F.col("u").isNotNull(), F.col(f"u.{c}"))
                                   .otherwise(F.col(c))
                                   for c in ("first_name", "last_name", "email")})
                     .select(*customers.columns))
    return outcomes, new_customers


def catalog_change_batch(products: DataFrame, changes: DataFrame):
    """Inserts, updates and activation changes to the catalog, in arrival order.

    Inserts compete for SKUs and EANs; an update or activation applies when
    its id exists at that moment (stored, or inserted by an earlier request).
    Returns ``(outcomes, new_products)``; outcomes are seq, op, accepted,
    reason (``malformed``, ``duplicate``, ``not_found`` or ``unknown_op``).
    """
    inserts = product_inserts(changes)
    decided = settle_unique_inserts(inserts, products, {"s:": "sku", "e:": "ean"})
    accepted = inserts.join(decided.where(F.col("accepted")).select("seq"), "seq")
    born = with_new_ids(accepted, [F.col("seq")], max_id(products)).withColumn(
        "active", F.lit(True))
    rows = (products.withColumn("born", F.lit(-1).cast("bigint"))
            .unionByName(born.select(*PRODUCT_COLUMNS, F.col("seq").alias("born"))))
    edits = (changes.where(F.col("parsed")
                           & F.col("op").isin("update", "activate", "deactivate"))
             .join(rows.select(F.col("id").alias("target_id"), "born"), "target_id", "left")
             .withColumn("matched", F.coalesce(F.col("seq") > F.col("born"), F.lit(False))))
    hits = edits.where(F.col("matched"))
    last_update = (hits.where(F.col("op") == "update").groupBy("target_id")
                   .agg(F.max_by(F.struct(*PRODUCT_UPDATE_COLUMNS), "seq").alias("u")))
    last_flag = (hits.where(F.col("op") != "update").groupBy("target_id")
                 .agg((F.max_by("op", "seq") == "activate").alias("_active")))
    new_products = (rows.join(last_update.withColumnRenamed("target_id", "id"), "id", "left")
                    .join(last_flag.withColumnRenamed("target_id", "id"), "id", "left")
                    .select(*[F.when(F.col("u").isNotNull(), F.col(f"u.{c}"))
                              .otherwise(F.col(c)).alias(c) if c in PRODUCT_UPDATE_COLUMNS
                              else F.coalesce("_active", "active").alias("active")
                              if c == "active" else F.col(c) for c in PRODUCT_COLUMNS]))
    edit_outcome = edits.select("seq", "op", F.col("matched").alias("accepted"),
                                F.when(~F.col("matched"), F.lit("not_found")).alias("reason"))
    insert_outcome = inserts.select("seq", "op").join(decided, "seq")
    is_edit = F.coalesce(F.col("parsed") & F.col("op").isin("update", "activate",
                                                             "deactivate"), F.lit(False))
    is_insert = F.coalesce(F.col("op") == "insert", F.lit(False))
    other = changes.where(~is_edit & ~is_insert)
    other_outcome = other.select("seq", "op", F.lit(False).alias("accepted"),
                                 F.when(~F.col("parsed"), F.lit("malformed"))
                                 .otherwise(F.lit("unknown_op")).alias("reason"))
    outcomes = edit_outcome.unionByName(insert_outcome).unionByName(other_outcome)
    return outcomes, new_products


def customer_account_batch(customers: DataFrame, changes: DataFrame):
    """Sign-ups, profile updates and activation changes, in arrival order.

    Sign-ups and updates compete for emails (and sign-ups for CPFs) through
    :func:`settle_customer_identities`; activation changes apply to existing
    customers, the latest winning.  Returns ``(outcomes, new_customers)``;
    outcomes are seq, op, accepted, reason.
    """
    # Read several times below, so the request bodies are parsed once.
    changes = materialize(changes, "customer-changes")
    known = customers.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    tagged = changes.join(known, "target_id", "left")
    inserts = tagged.where(F.col("parsed") & (F.col("op") == "insert"))
    updates = tagged.where(F.col("parsed") & (F.col("op") == "update") & F.col("_known"))
    contenders = inserts.select("seq", F.lit(True).alias("is_insert"),
                                F.lit(None).cast("bigint").alias("who"), "email", "cpf") \
        .unionByName(updates.select("seq", F.lit(False).alias("is_insert"),
                                    F.col("target_id").alias("who"), "email",
                                    F.lit(None).cast("string").alias("cpf")))
    decided = settle_customer_identities(customers, contenders)
    activations = tagged.where(F.col("parsed") & F.col("op").isin("activate", "deactivate"))
    reason = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(F.col("op").isNull(), F.lit("unknown_op"))
              .when(F.col("op") == "insert",
                    F.when(~F.col("accepted"), F.lit("duplicate")))
              .when(F.col("op").isin("update", "activate", "deactivate")
                    & F.col("_known").isNull(), F.lit("not_found"))
              .when(F.col("op") == "update", F.when(~F.col("accepted"), F.lit("email_taken")))
              .when(~F.col("op").isin("activate", "deactivate"), F.lit("unknown_op")))
    outcomes = (tagged.join(decided, "seq", "left")
                .select("seq", "op", reason.isNull().alias("accepted"), reason.alias("reason")))
    won_updates = (updates.join(decided.where(F.col("accepted")), "seq")
                   .groupBy("target_id").agg(F.max_by(
                       F.struct("first_name", "last_name", "email"), "seq").alias("u")))
    flags = (activations.where(F.col("_known")).groupBy("target_id")
             .agg((F.max_by("op", "seq") == "activate").alias("_active")))
    updated = (customers.join(won_updates.withColumnRenamed("target_id", "id"), "id", "left")
               .join(flags.withColumnRenamed("target_id", "id"), "id", "left")
               .select("id", *[F.when(F.col("u").isNotNull(), F.col(f"u.{c}"))
                               .otherwise(F.col(c)).alias(c)
                               for c in ("first_name", "last_name")],
                       "cpf", F.when(F.col("u").isNotNull(), F.col("u.email"))
                       .otherwise(F.col("email")).alias("email"),
                       F.coalesce("_active", "active").alias("active"), "created_at"))
    signups = inserts.join(decided.where(F.col("accepted")).select("seq"), "seq")
    fresh = with_new_ids(signups, [F.col("seq")], max_id(customers)).select(
        "id", "first_name", "last_name", "cpf", "email", F.lit(True).alias("active"),
        F.col("ts").alias("created_at"))
    return outcomes, updated.unionByName(fresh)
