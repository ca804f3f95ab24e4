"""Coupon claims of checkouts that fill the first slot, the second, both, or both alike."""

from __future__ import annotations

from tests.builders import money, request, requests_of, table
from tirelake.operators.coupons import coupon_redemptions


def test_first_eligible_claim_wins_whatever_its_slot(spark):
    def checkout(seq, first=None, second=None):
        return request(seq, "checkout", customer_id=1, body={"endereco_id": 1, "cartoes": [], "frete": 0,
                                                             "cupom_codigo": first, "cupom_troca_codigo": second})

    coupons = table(spark, "coupons", [{"id": n, "code": code, "amount": money("5.00"), "used": False}
                                       for n, code in enumerate(["A", "B", "C"], 1)])
    log = [checkout(1, "C", "C"), checkout(2, "A"), checkout(3, None, "B"), checkout(4, "A", "B"), checkout(5, "C", "X")]
    got = {(r.seq, r.slot): (r.won, r.reason) for r in coupon_redemptions(requests_of(spark, log, "checkout"), coupons).collect()}
    assert got == {
        (1, 1): (False, "same_code"), (1, 2): (False, "same_code"),
        (2, 1): (True, None), (3, 2): (True, None),
        (4, 1): (False, "already_used"), (4, 2): (False, "already_used"),
        (5, 1): (True, None), (5, 2): (False, "invalid"),
    }
