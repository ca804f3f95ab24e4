"""Customers who compete for emails, against serving one request after the other."""

from __future__ import annotations

import logging
import random

from tests.builders import request, requests_of, table
from tirelake.operators.changes import update_customers


def _served(customers, updates):
    """Outcomes when each request sees the emails that all earlier ones left."""
    emails, outcomes = dict(customers), {}
    for seq, who, email in updates:
        if who not in emails:
            outcomes[seq] = "not_found"
        elif email is not None and any(e == email for other, e in emails.items() if other != who):
            outcomes[seq] = "email_taken"
        else:
            emails[who], outcomes[seq] = email, "updated"
    return outcomes, emails


def _settled(spark, customers, updates):
    stored = table(spark, "customers", [{"id": i, "email": email, "active": True} for i, email in customers])
    rows = [request(seq, "customer_change", body={"op": "update", "id": who, "email": email}) for seq, who, email in updates]
    outcomes, after = update_customers(stored, requests_of(spark, rows, "customer_change"))
    return {r.seq: r.outcome for r in outcomes.collect()}, {r.id: r.email for r in after.collect()}


def test_random_updates_match_serving_them_in_order(spark):
    rng = random.Random(8)
    for people, mails in ((4, 3), (12, 5)):
        address = lambda: rng.choice([None, *["m%d@example.com" % n for n in range(mails)]])
        customers = [(i, address()) for i in range(1, people)]
        updates = [(seq, rng.randrange(1, people + 1), address()) for seq in range(60)]
        assert _settled(spark, customers, updates) == _served(customers, updates)


def test_many_requests_for_one_held_email_take_few_rounds(spark, caplog):
    customers = [(i, "m%d@example.com" % i) for i in range(1001)]
    updates = [(seq, seq, "m0@example.com") for seq in range(1, 1001)] + [(2000, 0, "new@example.com"), (2001, 7, "m0@example.com")]
    with caplog.at_level(logging.INFO, logger="tirelake.operators.changes"):
        assert _settled(spark, customers, updates) == _served(customers, updates)
    assert int(caplog.messages[-1].split()[-2]) <= 3
