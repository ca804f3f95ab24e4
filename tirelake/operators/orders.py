"""Order history, order detail documents, delivery progress and invoices.

Child rows (lines, payments, exchanges) are aggregated per order *before*
they meet the order header, so no join fans an order out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tirelake.functions.money import MONEY_SUM, brl
from tirelake.functions.ordering import partition_position
from tirelake.functions.status import order_step, step_label

ADDRESS_FIELDS = ["recipient", "street", "number", "complement", "district", "city",
                  "state", "postal_code"]

LINE_STRUCT = ("struct<line_id:bigint,product_id:bigint,quantity:int,unit_price:decimal(12,2),"
               "brand:string,model:string,width:int,profile:int,rim:int,image_url:string>")
PAYMENT_STRUCT = ("struct<payment_id:bigint,amount:decimal(12,2),status:string,network:string,"
                  "last4:string>")
EXCHANGE_STRUCT = ("struct<exchange_id:bigint,product_id:bigint,quantity:int,status:string,"
                   "voucher_code:string>")


def _for_customer(orders: DataFrame, customer_id: int | None) -> DataFrame:
    if customer_id is None:
        return orders
    return orders.where(F.col("customer_id") == F.lit(customer_id))


def order_history(orders: DataFrame, addresses: DataFrame, order_items: DataFrame,
                  customer_id: int | None = None) -> DataFrame:
    """Every order, newest first per customer, with its address and line count.

    ``line_count`` counts order lines, not units (0 when the order has none).
    The address is the one whose id the order names, whoever owns it now.
    """
    orders = _for_customer(orders, customer_id)
    counts = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    addr = addresses.select(F.col("id").alias("address_id"), "street", "number", "district",
                            "city", "state")
    return (orders.select(F.col("id").alias("order_id"), "customer_id", "address_id",
                          "status", "freight", "total", "created_at")
            .join(addr, "address_id", "left")
            .join(counts, "order_id", "left")
            .select("customer_id", "order_id",
                    partition_position(["customer_id"], [F.col("created_at").desc_nulls_first(),
                                                         F.col("order_id").desc()])
                    .alias("position"),
                    "status", "freight", "total", "created_at", "street", "number",
                    "district", "city", "state",
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
                    .alias("line_count")))


def order_headers(orders: DataFrame, addresses: DataFrame,
                  customer_id: int | None = None) -> DataFrame:
    """Order header with its delivery address as stored now (NULLs if deleted)."""
    orders = _for_customer(orders, customer_id)
    addr = addresses.select(F.col("id").alias("address_id"), *ADDRESS_FIELDS)
    return (orders.join(addr, "address_id", "left")
            .select(F.col("id").alias("order_id"), "customer_id", "status", "freight",
                    "total", "coupon_id", "created_at", *ADDRESS_FIELDS))


def order_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines at the price paid with the product's current description."""
    prod = products.select(F.col("id").alias("product_id"), "brand", "model", "width",
                           "profile", "rim", "image_url")
    return (order_items.join(prod, "product_id", "inner")
            .select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity",
                    "unit_price",
                    (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)
                    .alias("line_total"),
                    "brand", "model", "width", "profile", "rim", "image_url"))


def order_payments(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Payments with the paying card's network and last digits; never the token."""
    card = cards.select(F.col("id").alias("card_id"), "network", "last4")
    return (payments.join(card, "card_id", "inner")
            .select(F.col("id").alias("payment_id"), "order_id", "amount", "status",
                    "network", "last4"))


def order_exchanges(exchanges: DataFrame, coupons: DataFrame) -> DataFrame:
    """Exchanged items with the voucher code (NULL for refunds)."""
    voucher = coupons.select(F.col("id").alias("coupon_id"), F.col("code").alias("voucher_code"))
    return (exchanges.join(voucher, "coupon_id", "left")
            .select(F.col("id").alias("exchange_id"), "order_id", "product_id", "quantity",
                    "status", "voucher_code"))


def _children(df: DataFrame, struct_ddl: str, name: str) -> DataFrame:
    """Collect an order's child rows into one array sorted by the child id."""
    item = StructType.fromDDL(struct_ddl.removeprefix("struct<").removesuffix(">")
                              .replace(":", " "))
    return df.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(*item.fieldNames())))
        .cast(ArrayType(item)).alias(name))


def order_documents(orders: DataFrame, addresses: DataFrame, order_items: DataFrame,
                    products: DataFrame, payments: DataFrame, cards: DataFrame,
                    exchanges: DataFrame, coupons: DataFrame) -> DataFrame:
    """One nested row per order: header, address and sorted child arrays.

    Each child list is collected per order first (sorted by its id), then
    joined to the header, so the header never fans out; an order without
    children gets empty arrays.
    """
    headers = order_headers(orders, addresses)
    lines = _children(order_lines(order_items, products), LINE_STRUCT, "lines")
    pays = _children(order_payments(payments, cards), PAYMENT_STRUCT, "payments")
    exch = _children(order_exchanges(exchanges, coupons), EXCHANGE_STRUCT, "exchanges")
    doc = headers.join(lines, "order_id", "left").join(pays, "order_id", "left") \
        .join(exch, "order_id", "left")
    for name, ddl in (("lines", LINE_STRUCT), ("payments", PAYMENT_STRUCT),
                      ("exchanges", EXCHANGE_STRUCT)):
        doc = doc.withColumn(name, F.coalesce(F.col(name), F.array().cast(f"array<{ddl}>")))
    return doc


def order_documents_json(documents: DataFrame) -> DataFrame:
    """Each document as JSON text, NULL fields written as ``null``."""
    return documents.select(
        "order_id",
        F.to_json(F.struct(*documents.columns), {"ignoreNullFields": "false"})
        .alias("document"))


def write_order_documents(documents: DataFrame, out_dir: str) -> None:
    """Write documents as JSON lines into a new folder, NULL fields kept."""
    (documents.write.mode("errorifexists").option("ignoreNullFields", "false")
     .json(out_dir))


def order_progress(orders: DataFrame) -> DataFrame:
    """Delivery step (0-5) and percent complete of each order's status."""
    step = order_step(F.col("status"))
    return orders.select(F.col("id").alias("order_id"), "status", step.alias("step"),
                         (step * 20).alias("percent"))


def order_timeline(orders: DataFrame) -> DataFrame:
    """One row per reached step, each stamped with the order's creation time."""
    return (orders.select(F.col("id").alias("order_id"), "created_at",
                          F.explode(F.sequence(F.lit(0), order_step(F.col("status"))))
                          .alias("step"))
            .select("order_id", "step", step_label(F.col("step")).alias("label"),
                    F.col("created_at").alias("at")))


def order_invoices(documents: DataFrame) -> DataFrame:
    """Printable invoice text per order, money in Brazilian format.

    The text lists the delivery address, each line with its total, the
    freight, the order total and each payment as ``network **** last4``.
    """
    line_text = F.transform(F.col("lines"), lambda l: F.concat_ws(
        "", l["quantity"].cast("string"), F.lit("x "),
        F.concat_ws(" ", l["brand"], l["model"]), F.lit(" - "),
        F.coalesce(brl(l["quantity"] * l["unit_price"]), F.lit("-"))))
    pay_text = F.transform(F.col("payments"), lambda p: F.concat_ws(
        "", p["network"], F.lit(" **** "), p["last4"], F.lit(" - "),
        F.coalesce(brl(p["amount"]), F.lit("-"))))
    street = F.concat_ws(" ", F.col("street"), F.col("number"))
    city = F.concat_ws(" - ", F.col("city"), F.col("state"))
    # Parts of which nothing is known leave no comma behind.
    address = F.concat_ws(", ", F.nullif(street, F.lit("")), F.col("complement"), F.col("district"),
                          F.nullif(city, F.lit("")), F.col("postal_code"))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("NOTA FISCAL - Pedido #"), F.col("order_id").cast("string")),
        F.concat(F.lit("Data: "), F.date_format("created_at", "dd/MM/yyyy HH:mm")),
        F.concat(F.lit("Entrega: "), F.coalesce(F.col("recipient"), F.lit("-")), F.lit(" - "),
                 F.when(address == "", F.lit("-")).otherwise(address)),
        F.lit("Itens:"),
        F.array_join(line_text, "\n"),
        F.concat(F.lit("Frete: "), F.coalesce(brl(F.col("freight")), F.lit("-"))),
        F.concat(F.lit("Total: "), F.coalesce(brl(F.col("total")), F.lit("-"))),
        F.lit("Pagamentos:"),
        F.array_join(pay_text, "\n"),
    )
    return documents.select(
        "order_id", "customer_id", "created_at",
        F.aggregate(F.col("lines"), F.lit(0).cast("decimal(18,2)"),
                    lambda acc, l: (acc + F.coalesce(l["quantity"] * l["unit_price"],
                                                     F.lit(0))).cast("decimal(18,2)"))
        .alias("goods_total"),
        "freight", "total", text.alias("invoice_text"))


# Reference SQL (DuckDB) for the order queries, over the tables as views.
ORDER_HISTORY_SQL = """
WITH joined AS (
  SELECT o.customer_id, o.id AS order_id, o.status, o.freight, o.total, o.created_at,
         a.street, a.number, a.district, a.city, a.state, count(i.id) AS line_count
  FROM shop_orders o
  LEFT JOIN addresses a ON a.id = o.address_id
  LEFT JOIN order_items i ON i.order_id = o.id
  GROUP BY ALL)
SELECT customer_id, order_id,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY created_at DESC NULLS FIRST, order_id DESC) AS INTEGER)
         AS position,
       status, freight, total, created_at, street, number, district, city, state,
       CAST(line_count AS BIGINT) AS line_count
FROM joined
"""

ORDER_HEADERS_SQL = """
SELECT o.id AS order_id, o.customer_id, o.status, o.freight, o.total, o.coupon_id, o.created_at,
       a.recipient, a.street, a.number, a.complement, a.district, a.city, a.state, a.postal_code
FROM shop_orders o LEFT JOIN addresses a ON a.id = o.address_id
"""

ORDER_LINES_SQL = """
SELECT i.id AS line_id, i.order_id, i.product_id, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(18,2)) AS line_total,
       p.brand, p.model, p.width, p.profile, p.rim, p.image_url
FROM order_items i JOIN products p ON p.id = i.product_id
"""

ORDER_PAYMENTS_SQL = """
SELECT y.id AS payment_id, y.order_id, y.amount, y.status, c.network, c.last4
FROM payments y JOIN cards c ON c.id = y.card_id
"""

ORDER_EXCHANGES_SQL = """
SELECT x.id AS exchange_id, x.order_id, x.product_id, x.quantity, x.status,
       c.code AS voucher_code
FROM exchanges x LEFT JOIN coupons c ON c.id = x.coupon_id
"""

_STEP_CASE = """CASE status WHEN 'AGUARDANDO_PAGAMENTO' THEN 0 WHEN 'PAGAMENTO_APROVADO' THEN 1
  WHEN 'EM_PROCESSAMENTO' THEN 2 WHEN 'ENVIADO' THEN 3 WHEN 'SAIU_PARA_ENTREGA' THEN 4
  WHEN 'ENTREGUE' THEN 5 ELSE 0 END"""

ORDER_PROGRESS_SQL = f"""
SELECT id AS order_id, status, CAST({_STEP_CASE} AS INTEGER) AS step,
       CAST(20 * {_STEP_CASE} AS INTEGER) AS percent
FROM shop_orders
"""

ORDER_TIMELINE_SQL = f"""
SELECT o.id AS order_id, CAST(s.step AS INTEGER) AS step,
       ['AGUARDANDO_PAGAMENTO', 'PAGAMENTO_APROVADO', 'EM_PROCESSAMENTO', 'ENVIADO',
        'SAIU_PARA_ENTREGA', 'ENTREGUE'][s.step + 1] AS label,
       o.created_at AS at
FROM shop_orders o,
     LATERAL (SELECT unnest(generate_series(0, {_STEP_CASE.replace('status', 'o.status')}))
              AS step) s
"""
