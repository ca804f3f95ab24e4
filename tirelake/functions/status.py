"""Order delivery steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six order statuses, in delivery order; the index is the step (0-5).
ORDER_STEPS = (
    "AGUARDANDO_PAGAMENTO",
    "PAGAMENTO_APROVADO",
    "EM_PROCESSAMENTO",
    "ENVIADO",
    "SAIU_PARA_ENTREGA",
    "ENTREGUE",
)

# Status given to an order when checkout commits it.
CHECKOUT_STATUS = "EM_PROCESSAMENTO"


def order_step(status: Column) -> Column:
    """Exact (case- and blank-sensitive) status to step; anything else is 0."""
    expr = F.when(F.lit(False), F.lit(0))
    for step, name in enumerate(ORDER_STEPS):
        expr = expr.when(status == F.lit(name), F.lit(step))
    return expr.otherwise(F.lit(0))


def step_label(step: Column) -> Column:
    """Status name of a step number."""
    return F.element_at(F.array(*[F.lit(s) for s in ORDER_STEPS]), step + 1)
