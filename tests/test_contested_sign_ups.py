"""Sign-ups that nobody contests stay out of the rounds that settle the others."""

from __future__ import annotations

from tests.builders import request, requests_of, table
from tirelake.operators import changes


def test_rounds_hold_contested_sign_ups_only(spark, monkeypatch):
    sizes, write = [], changes.materialize

    def counted(df, label):
        rows = write(df, label)
        if label == "identity-decisions":
            sizes.append(rows.count())
        return rows

    monkeypatch.setattr(changes, "materialize", counted)
    # Made-up sign-ups: the last two want one email, which no one else does.
    sign_ups = [request(k, "customer_change", body={"op": "insert", "nome": "A", "cpf": f"{k}", "email": f"{min(k, 20)}@shop.example"})
                for k in range(1, 22)]
    stored = table(spark, "customers", [{"id": 1, "email": "stored@shop.example", "cpf": "0", "active": True}])
    outcomes, customers = changes.customer_account_batch(stored, requests_of(spark, sign_ups, "customer_change"))
    assert {r.seq: r.reason for r in outcomes.collect()} == {**dict.fromkeys(range(1, 21)), 21: "duplicate"}
    assert customers.count() == 21
    assert sizes[0] == sizes[-1] == 21 and set(sizes[1:-1]) == {2}
