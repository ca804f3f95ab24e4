"""Which request bodies count as one JSON object."""

from __future__ import annotations

import os

from tests.builders import request, requests_of, table
from tirelake.sources.requests import BODY_KINDS, distinct_requests, parse_api_requests, request_tables
from tirelake.streaming.request_tables import TABLES, start_request_tables_stream, streamed_table

# Made up for the test, some of them broken on purpose.
BODIES = [('{"a":1}', True), ('\n {"a":{"b":[1,2]}} \n', True), ('{}', True), ('{"a":1} {"b":2}', False), ('{"a":1}x}', False),
          ('{"a":1},{"b":2}', False), ("{'a':1}", False), ('{"a":1', False), ('[{"a":1}]', False), ('', False), (None, False)]


def test_only_a_single_object_parses(spark):
    log = spark.createDataFrame([(n, None, BODY_KINDS[0], 1, body) for n, (body, _) in enumerate(BODIES)],
                                "seq long, ts timestamp, kind string, customer_id long, body string")
    got = {r.seq: r.parsed for r in parse_api_requests(log).collect()}
    assert got == {n: parsed for n, (_, parsed) in enumerate(BODIES)}


def test_a_field_of_another_type_does_not_spoil_the_body(spark):
    # Made up for the test: lists, texts and numbers where the shop's pages send something else.
    bodies = [{"endereco_id": 1, "cartoes": "x"}, {"endereco_id": {"a": 1}, "cartoes": [{"cartao_id": "7", "valor": "2.50"}]},
              {"cartoes": None}, {"cartoes": []}]
    rows = requests_of(spark, [request(n, "checkout", body=body) for n, body in enumerate(bodies)], "checkout").orderBy("seq").collect()
    assert all(r.parsed for r in rows) and [r.address_id for r in rows] == [1, None, None, None]
    assert [r.cards and [(c.card_id, str(c.amount)) for c in r.cards] for r in rows] == [None, [(7, "2.50")], None, []]


def test_broken_sign_ups_are_recognised_by_their_text(spark):
    # Made up for the test: truncated and wrongly written bodies.
    bodies = ['{"op": "insert", "nome": "A', "op=\"insert\"", '{"op": "update", "id": 1', "insert", '["insert"]']
    rows = requests_of(spark, [request(n, "customer_change", body=body) for n, body in enumerate(bodies)], "customer_change")
    assert [(r.op, r.parsed) for r in rows.orderBy("seq").collect()] == [
        ("insert", False), ("insert", False), ("update", False), (None, False), ("insert", False)]


def test_batch_and_stream_fill_the_same_tables(spark, scratch):
    # Made up for the test: every kind with good and bad bodies, an unknown kind and late copies.
    bodies = ['{"id": 1, "op": "update", "cartoes": "x", "itens": 3}', '{"id": 1', None]
    rows = [request(100 * k + n, kind, body=body, customer_id=n) for k, kind in enumerate(TABLES[:-2]) for n, body in enumerate(bodies)]
    log = table(spark, "api_requests", [*rows, request(9999, "new_kind", body="x"), *rows[::3]])
    live = os.path.join(scratch, "live")
    log.repartition(3).write.parquet(live)
    start_request_tables_stream(spark, live, f"{scratch}/sink", f"{scratch}/ckpt", 1)
    start_request_tables_stream(spark, live, f"{scratch}/sink", f"{scratch}/ckpt", 1)
    seqs = []
    with request_tables(log) as tables:
        assert set(tables) == set(TABLES)
        for name, rows in tables.items():
            streamed = streamed_table(spark, f"{scratch}/sink", name)
            want = sorted(rows.collect(), key=lambda r: r.seq)
            assert sorted(streamed.select(rows.columns).collect(), key=lambda r: r.seq) == want
            seqs += [r.seq for r in want]
            if name == "malformed":
                assert {r.seq for r in want} == {r.seq for r in parse_api_requests(log).where("not parsed").collect()}
    assert sorted(seqs) == sorted(r.seq for r in distinct_requests(log).collect())
