"""Coupon checks: cart-page eligibility and competing checkout redemptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelake.functions.text import strip_blanks


def qualifying(claims: DataFrame, coupons: DataFrame, code_col: str) -> DataFrame:
    """Claims joined to every coupon they qualify for at their own ``ts``.

    A coupon qualifies when its code equals the claim exactly, it is not used,
    it has no expiry or expires after the claim, and it has no owner or the
    claimant owns it.  Equi-join on the code with the rest as a residual
    condition; a hot public code is split by adaptive skew handling.
    """
    c = coupons.select(F.col("id").alias("_cid"), F.col("code").alias("_code"),
                       F.col("customer_id").alias("_owner"), F.col("amount").alias("_amount"),
                       F.col("used").alias("_used"), F.col("valid_until").alias("_until"))
    cond = ((F.col(code_col) == F.col("_code"))
            & ~F.coalesce(F.col("_used"), F.lit(False))
            & (F.col("_until").isNull() | (F.col("_until") > F.col("ts")))
            & (F.col("_owner").isNull() | (F.col("_owner") == F.col("customer_id"))))
    return claims.join(c, cond, "inner")


def lowest_qualifying(claims: DataFrame, coupons: DataFrame, code_col: str,
                      keys: list[str]) -> DataFrame:
    """Per claim (``keys``), the lowest qualifying coupon id and its amount."""
    return (qualifying(claims, coupons, code_col).groupBy(*keys)
            .agg(F.min(F.struct("_cid", "_amount")).alias("_best"))
            .select(*keys, F.col("_best._cid").alias("coupon_id"),
                    F.col("_best._amount").alias("amount")))


def coupon_eligibility(claims: DataFrame, coupons: DataFrame) -> DataFrame:
    """Check each cart-page coupon claim (trimmed code) without consuming anything."""
    base = claims.select("seq", "ts", "customer_id",
                         strip_blanks(F.col("code_raw")).alias("code"))
    best = lowest_qualifying(base.where(F.col("code").isNotNull()), coupons, "code", ["seq"])
    return (base.join(best, "seq", "left")
            .select("seq", "code", F.col("coupon_id").isNotNull().alias("valid"),
                    "coupon_id", "amount"))


def checkout_claims(checkouts: DataFrame) -> DataFrame:
    """One row per non-empty coupon slot of a parsed checkout: seq, slot, code."""
    slots = F.array(F.struct(F.lit(1).alias("slot"), F.col("coupon_code").alias("code")),
                    F.struct(F.lit(2).alias("slot"),
                             F.col("exchange_coupon_code").alias("code")))
    same = (F.coalesce(F.col("coupon_code"), F.lit("")) != "") & (
        F.col("coupon_code").eqNullSafe(F.col("exchange_coupon_code")))
    return (checkouts.where(F.col("parsed"))
            .select("seq", "ts", "customer_id", same.alias("same_code"),
                    F.explode(slots).alias("s"))
            .select("seq", "ts", "customer_id", "same_code", "s.slot", "s.code")
            .where(F.col("code").isNotNull() & (F.col("code") != "")))


def coupon_redemptions(checkouts: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per coupon, the first eligible claim in (seq, slot) order wins it.

    The winner of each coupon is found with a grouped ``min`` rather than a
    window, so a coupon that thousands of requests claim is pre-aggregated
    on the map side instead of landing whole in one task.
    """
    claims = checkout_claims(checkouts)
    best = lowest_qualifying(claims, coupons, "code", ["seq", "slot"])
    tagged = claims.join(best, ["seq", "slot"], "left")
    winners = (tagged.where(F.col("coupon_id").isNotNull() & ~F.col("same_code"))
               .groupBy("coupon_id").agg(F.min(F.struct("seq", "slot")).alias("_w")))
    out = tagged.join(winners, "coupon_id", "left")
    won = (F.col("coupon_id").isNotNull() & ~F.col("same_code")
           & (F.col("_w.seq") == F.col("seq")) & (F.col("_w.slot") == F.col("slot")))
    reason = (F.when(F.col("same_code"), F.lit("same_code"))
              .when(F.col("coupon_id").isNull(), F.lit("invalid"))
              .when(~won, F.lit("already_used")))
    return out.select("seq", "slot", "code", "coupon_id", won.alias("won"),
                      reason.alias("reason"))
