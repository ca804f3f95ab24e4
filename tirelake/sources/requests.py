"""The raw request log: de-duplication, JSON bodies and typed request tables.

The log holds one row per request, delivered at least once: copies share a
``seq`` and are identical.  Bodies are the JSON payloads as sent, with
Portuguese keys; numbers may arrive as numeric text.  Bodies are parsed with
``from_json`` against all-text schemas so that ``"25.00"`` and ``25.0`` read
alike, and typed afterwards with ``try_cast`` so junk becomes NULL without
failing the request.  A body that is not one JSON object is *malformed*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tirelake.functions.money import int_from_text, money_from_text
from tirelake.session import discard, materialize
from tirelake.sources.tables import read_table

CORRUPT = "_corrupt"

# Body keys per request kind, as the shop's pages send them.
BODY_FIELDS = {
    "coupon_claim": ["codigo"],
    "account_check": ["email"],
    "checkout": ["endereco_id", "cartoes", "cupom_codigo", "cupom_troca_codigo", "frete"],
    "exchange": ["pedidoId", "itensParaTroca", "acao", "valorTotal"],
    "guest_merge": ["itens"],
    "product_change": ["op", "id", "marca", "modelo", "largura", "perfil", "aro",
                       "indice_carga", "indice_velocidade", "tipo_desenho", "dot",
                       "preco_custo", "preco_venda", "estoque", "sku", "ean",
                       "inmetro_consumo", "inmetro_aderencia", "inmetro_ruido", "imagem_url"],
    "customer_change": ["op", "id", "nome", "sobrenome", "cpf", "email"],
    "address_change": ["op", "id", "nome_destinatario", "tipo", "logradouro", "numero",
                       "complemento", "bairro", "cidade", "estado", "cep"],
    "card_change": ["op", "id", "bandeira", "nome_impresso", "numero_final", "token",
                    "principal"],
    "vehicle_change": ["op", "id", "marca", "modelo", "ano", "versao", "principal"],
    "primary_choice": ["tipo", "id"],
}

# Keys of the objects inside list-valued body fields.
LIST_FIELDS = {
    "cartoes": ["cartao_id", "valor"],
    "itensParaTroca": ["pneu_id", "qtd"],
    "itens": ["pneu_id", "quantidade", "preco_unitario", "marca", "modelo", "largura",
              "perfil", "aro", "imagem_url"],
}

BODY_KINDS = tuple(BODY_FIELDS)
COLUMN_KINDS = ("product_view", "cart_view", "cart_clear", "cart_add", "cart_set", "cart_remove",
                "stock_move", "order_status")

BASE_COLUMNS = ["seq", "ts", "kind", "customer_id", "guest_id", "product_id", "order_id",
                "cart_item_id", "quantity", "status", "body"]


def request_log(spark: SparkSession, root: str, log: str = "api_requests") -> DataFrame:
    """A raw log, typed, copies included."""
    return read_table(spark, root, log)


def distinct_requests(log: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """One row per ``seq``, optionally of some kinds only.

    Copies of a request are identical rows, so whole-row ``distinct`` removes
    them with a hash aggregate (``dropDuplicates`` on ``seq`` alone would keep
    the other columns through a sort-based ``first`` aggregate).  The kind
    filter sits below it so it reaches the scan.
    """
    if kinds is not None:
        log = log.where(F.col("kind").isin(list(kinds)))
    return log.distinct()


def _texts(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def body_is_object(body: Column, parsed: Column) -> Column:
    """True when the body parsed as exactly one JSON object.

    ``from_json`` ignores what follows the object, so the body must also be a single
    element when it stands in an array before another one.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))).eqNullSafe(2)
    return (body.isNotNull() & parsed.isNotNull() & parsed[CORRUPT].isNull() & alone
            & F.regexp_like(body, F.lit(r"(?s)^\s*\{.*\}\s*$")))


def _read_body(fields: Iterable[str]) -> Column:
    return F.from_json(F.col("body"), _texts([*fields, CORRUPT]),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


def parse_body(df: DataFrame, kind: str) -> DataFrame:
    """Add ``j`` (the body as a struct of texts and lists) and ``parsed`` for one kind.

    Every field is read as text first, so that no field of another type than expected makes
    a body malformed. A list that is none reads as NULL.
    """
    df = df.withColumn("j", _read_body(BODY_FIELDS[kind])).withColumn("parsed", body_is_object(F.col("body"), F.col("j")))
    for name in [f for f in BODY_FIELDS[kind] if f in LIST_FIELDS]:
        items = F.from_json(F.col("j")[name], ArrayType(_texts(LIST_FIELDS[name])))
        df = df.withColumn("j", F.col("j").withField(name, items))
    return df


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def typed_requests(log: DataFrame, kind: str, dedupe: bool = True) -> DataFrame:
    """Distinct requests of one kind, with the body's fields typed.

    The result keeps the log's columns (``body`` only where it has fields) and adds ``parsed`` plus typed fields
    with English names.  Fields of malformed requests are NULL.  A stream
    that already dropped re-deliveries passes ``dedupe=False``.
    """
    if kind not in BODY_FIELDS:
        log = log.drop("body")  # the widest column is then never read nor shuffled
    df = distinct_requests(log, [kind]) if dedupe else log.where(F.col("kind") == kind)
    if kind not in BODY_FIELDS:
        return df.withColumn("parsed", F.lit(True))
    df = parse_body(df, kind)
    j = F.col("j")
    ok = F.col("parsed")

    def field(name: str) -> Column:
        return F.when(ok, j[name])

    typed: dict[str, Column]
    if kind == "coupon_claim":
        typed = {"code_raw": field("codigo")}
    elif kind == "account_check":
        typed = {"email": field("email")}
    elif kind == "checkout":
        typed = {
            "address_id": int_from_text(field("endereco_id")),
            "cards": F.when(ok, F.transform(j["cartoes"], lambda c: F.struct(
                int_from_text(c["cartao_id"]).alias("card_id"),
                money_from_text(c["valor"]).alias("amount")))),
            "coupon_code": field("cupom_codigo"),
            "exchange_coupon_code": field("cupom_troca_codigo"),
            "freight_sent": money_from_text(field("frete")),
        }
    elif kind == "exchange":
        typed = {
            "exchange_order_id": int_from_text(field("pedidoId")),
            "items": F.when(ok, F.transform(j["itensParaTroca"], lambda c: F.struct(
                int_from_text(c["pneu_id"]).alias("product_id"),
                int_from_text(c["qtd"], "int").alias("quantity")))),
            "action": field("acao"),
            "claimed_amount": money_from_text(field("valorTotal"), "decimal(18,2)"),
        }
    elif kind == "guest_merge":
        typed = {"items": F.when(ok, F.transform(j["itens"], lambda c: F.struct(
            int_from_text(c["pneu_id"]).alias("product_id"),
            int_from_text(c["quantidade"]).alias("quantity"),
            money_from_text(c["preco_unitario"]).alias("unit_price"),
            c["marca"].alias("brand"), c["modelo"].alias("model"),
            int_from_text(c["largura"], "int").alias("width"),
            int_from_text(c["perfil"], "int").alias("profile"),
            int_from_text(c["aro"], "int").alias("rim"),
            c["imagem_url"].alias("image_url"))))}
    elif kind == "product_change":
        typed = {
            "op": field("op"), "target_id": int_from_text(field("id")),
            "brand": field("marca"), "model": field("modelo"),
            "width": int_from_text(field("largura"), "int"),
            "profile": int_from_text(field("perfil"), "int"),
            "rim": int_from_text(field("aro"), "int"),
            "load_index": field("indice_carga"), "speed_index": field("indice_velocidade"),
            "tread": field("tipo_desenho"), "dot": field("dot"),
            "cost": money_from_text(field("preco_custo")),
            "price": money_from_text(field("preco_venda")),
            "stock": int_from_text(field("estoque"), "int"),
            "sku": field("sku"), "ean": field("ean"),
            "fuel_grade": field("inmetro_consumo"), "grip_grade": field("inmetro_aderencia"),
            "noise_db": int_from_text(field("inmetro_ruido"), "int"),
            "image_url": field("imagem_url"),
        }
    elif kind == "customer_change":
        typed = {"op": field("op"), "target_id": int_from_text(field("id")),
                 "first_name": field("nome"), "last_name": field("sobrenome"),
                 "cpf": field("cpf"), "email": field("email")}
    elif kind == "address_change":
        typed = {"op": field("op"), "target_id": int_from_text(field("id")),
                 "recipient": field("nome_destinatario"), "address_kind": field("tipo"),
                 "street": field("logradouro"), "number": field("numero"),
                 "complement": field("complemento"), "district": field("bairro"),
                 "city": field("cidade"), "state": field("estado"),
                 "postal_code": field("cep")}
    elif kind == "card_change":
        typed = {"op": field("op"), "target_id": int_from_text(field("id")),
                 "network": field("bandeira"), "holder": field("nome_impresso"),
                 "last4": field("numero_final"), "token": field("token"),
                 "principal": F.trim(field("principal")).try_cast("boolean")}
    elif kind == "vehicle_change":
        typed = {"op": field("op"), "target_id": int_from_text(field("id")),
                 "make": field("marca"), "model": field("modelo"),
                 "year": int_from_text(field("ano"), "int"), "version": field("versao"),
                 "principal": F.trim(field("principal")).try_cast("boolean")}
    elif kind == "primary_choice":
        typed = {"choice_kind": field("tipo"), "target_id": int_from_text(field("id"))}
    else:
        raise ValueError(f"no body fields declared for {kind}")
    if "op" in typed:
        typed["op"] = F.when(ok, j["op"]).otherwise(op_from_raw_body(F.col("body")))
    return df.withColumns(typed).drop("j")


def op_from_raw_body(body: Column) -> Column:
    """The ``op`` of a change request read from raw text, for bodies that do not parse.

    A truncated or mistyped body still says what it meant to do; a request is
    classified by that op and then reported as malformed. One that holds the word
    ``"insert"`` in double quotes anywhere counts as an insert.
    """
    found = F.regexp_extract(body, r'"op"\s*[:=]\s*"([A-Za-z_]+)"', 1)
    return F.when(F.contains(body, F.lit('"insert"')), F.lit("insert")).when(found != "", found)


def holds_object() -> Column:
    """Whether ``body`` is one JSON object."""
    return body_is_object(F.col("body"), _read_body([]))


def _parses() -> Column:
    """Whether a request of any kind can be read: those without a body always can."""
    needs_body = F.col("kind").isin(list(BODY_KINDS))
    return F.when(needs_body, holds_object()).otherwise(F.lit(True))


def parse_api_requests(log: DataFrame) -> DataFrame:
    """One row per distinct ``seq``: seq, ts, kind, customer_id, parsed.

    Kinds that carry their data in a body are malformed when the body is NULL
    or not one JSON object; other kinds read their columns and always parse.
    """
    return distinct_requests(log).select("seq", "ts", "kind", "customer_id", _parses().alias("parsed"))


@contextmanager
def request_tables(log: DataFrame, dedupe: bool = True) -> Iterator[dict[str, DataFrame]]:
    """One typed table per kind (lists kept as arrays of structs), plus ``malformed`` and ``other``.

    ``malformed`` keeps the raw body of every request set aside, ``other`` requests of unknown
    kinds; each ``seq`` is in one table. The log is read and freed of copies once and stored by
    table, so the tables can be read while the context lasts.
    """
    kinds = [*COLUMN_KINDS, *BODY_KINDS]
    table = (F.when(~_parses(), F.lit("malformed")).when(F.col("kind").isin(kinds), F.col("kind")).otherwise(F.lit("other")))
    requests = distinct_requests(log) if dedupe else log
    stored = materialize(requests.select(*BASE_COLUMNS, table.alias("table")), "requests", ["table"])
    rows_of = lambda name: stored.where(F.col("table") == name).drop("table")
    yield {**{kind: typed_requests(rows_of(kind), kind, dedupe=False).drop("body", "parsed") for kind in kinds},
           "malformed": rows_of("malformed").select("seq", "ts", "kind", "customer_id", "body"), "other": rows_of("other")}
    discard(stored)
