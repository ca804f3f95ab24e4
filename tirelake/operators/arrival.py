"""Requests that compete for limited resources, decided as if one by one in ``seq`` order.

Checkouts compete for stock, single-use coupons and each buyer's cart;
sign-ups compete for CPFs and emails; new products for SKUs and EANs;
returns for (order, product) pairs.  A refused request consumes nothing, so
one running sum over all requests is wrong (stock 5 and demands 4, 3, 1
accept the first and the third).

Each request is reduced to *claims* ``(seq, resource, need, amount,
capacity)``: it fits a resource when the amount already consumed by earlier
*accepted* requests plus ``need`` stays within ``capacity``, and when
accepted it consumes ``amount``.  Requests are then settled in rounds, each
a running sum per resource ordered by ``seq``:

1. an undecided request is refused when some claim cannot fit even if every
   undecided earlier request were refused;
2. it is accepted when every claim fits even if every undecided earlier
   request were accepted.

The earliest undecided request is always settled, so the loop ends; in
practice a few rounds settle nearly all of millions of requests because conflicts are
local.  The longest chain of conflicts would need many more rounds for a few requests, so
once no more than ``LAST_CLAIMS`` claims are left, one task serves them in turn.  A claim carries what accepted requests before it have taken, so a round
reads only the claims that the round before left open.  Each round is written to
the shared checkpoint folder, to keep the plan short and to survive lost
executors, and deleted at the end.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelake.functions.scan import DEFAULT_BUCKET_WIDTH, prefix_sums
from tirelake.session import discard, materialize

UNDECIDED, ACCEPTED, REFUSED = "U", "A", "R"
# Claims that one task may settle; it holds one number for each of their resources.
LAST_CLAIMS = 100_000
log = logging.getLogger(__name__)


def _combine(claims: DataFrame) -> DataFrame:
    """One claim per (request, resource): the largest need, the summed amount."""
    return claims.groupBy("seq", "resource").agg(
        F.max("need").cast("bigint").alias("need"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.min("capacity").cast("bigint").alias("capacity"))


def _serve_in_turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the undecided requests among claims sorted by ``seq`` one by one."""
    newly, decided = Counter(), []
    claims = (claim for batch in batches for claim in batch.itertuples(index=False))
    for seq, own in groupby(claims, lambda claim: claim.seq):
        own = list(own)
        accepted = own[0].state == ACCEPTED or all(c.taken + newly[c.resource] + c.need <= c.capacity for c in own)
        if accepted:
            newly.update({c.resource: c.amount for c in own})
        if own[0].state == UNDECIDED:
            decided.append((seq, ACCEPTED if accepted else REFUSED))
    yield pd.DataFrame(decided, columns=["seq", "state"])


def settle_in_arrival_order(claims: DataFrame, requests: DataFrame | None = None,
                            bucket_width: int | None = DEFAULT_BUCKET_WIDTH, last_claims: int = LAST_CLAIMS) -> DataFrame:
    """Decide competing requests exactly as serial execution in ``seq`` order would.

    ``claims`` has seq, resource (string), need, amount and capacity;
    ``requests`` (seq) lists every candidate, including any without claims
    (those are accepted).  Up to ``last_claims`` claims are left to one task.
    Returns ``seq, accepted``.
    """
    state, request = F.col("state"), Window.partitionBy("seq")
    rows = materialize(_combine(claims).withColumns({"taken": F.lit(0).cast("bigint"), "state": F.lit(UNDECIDED)}), "claims")
    count = lambda: rows.agg(F.count(F.lit(1)), F.count_if(state == UNDECIDED)).first()
    rounds, (size, remaining) = [rows], count()
    while remaining and size > last_claims:
        # So few claims fill no more than one range of a running sum, even if all are on one resource.
        width = None if bucket_width and size <= bucket_width else bucket_width
        running = prefix_sums(rows.where(state != REFUSED), ["resource"], "seq", {
            "newly": F.when(state == ACCEPTED, F.col("amount")),
            "maybe_more": F.when((state == UNDECIDED) & (F.col("amount") > 0), F.col("amount")),
            "maybe_less": F.when((state == UNDECIDED) & (F.col("amount") < 0), F.col("amount")),
        }, inclusive=False, bucket_width=width)
        waiting = running.where(state == UNDECIDED).withColumn("taken", F.col("taken") + F.col("newly")).drop("newly", "state")
        used = F.col("taken") + F.col("need")
        verdict = (F.when(F.bool_or(used + F.col("maybe_less") > F.col("capacity")).over(request), REFUSED)
                   .when(F.bool_or(used + F.col("maybe_more") > F.col("capacity")).over(request), UNDECIDED)
                   .otherwise(ACCEPTED))
        rows = materialize(waiting.withColumn("state", verdict).drop("maybe_more", "maybe_less"), "claims")
        rounds.append(rows)
        size, left = count()
        if left >= remaining:
            raise RuntimeError("arrival-order settlement made no progress; the earliest "
                               "undecided request should always be decidable")
        remaining = left
    log.info("settled competing requests in %d rounds", len(rounds) - 1)
    if remaining:
        in_turn = rows.where(state != REFUSED).repartition(1).sortWithinPartitions("seq").mapInPandas(_serve_in_turn, "seq bigint, state string")
        rounds.append(materialize(in_turn, "claims"))
    decided = reduce(DataFrame.unionByName, [r.where(state != UNDECIDED).select("seq", "state") for r in rounds]).distinct()
    if requests is not None:
        decided = requests.select("seq").distinct().join(decided, "seq", "full")
    decided = materialize(decided.select("seq", F.coalesce(state == ACCEPTED, F.lit(True)).alias("accepted")), "decisions")
    for done in rounds:
        discard(done)
    return decided


def consumed_before(claims: DataFrame, decisions: DataFrame,
                    bucket_width: int | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every claim with ``taken``: the amount accepted earlier requests consumed.

    ``claims`` may include requests that never competed (refused for other
    reasons); they consume nothing but learn what was taken before them, so
    a refusal can be explained against its accepted predecessors.
    """
    combined = _combine(claims).join(decisions, "seq", "left")
    return prefix_sums(combined, ["resource"], "seq", {
        "taken": F.when(F.coalesce(F.col("accepted"), F.lit(False)), F.col("amount"))},
        inclusive=False, bucket_width=bucket_width)


def fits(claims_with_taken: DataFrame) -> DataFrame:
    """Per claim, whether it fits after what accepted predecessors consumed."""
    return claims_with_taken.withColumn(
        "fits", F.col("taken") + F.col("need") <= F.col("capacity"))
