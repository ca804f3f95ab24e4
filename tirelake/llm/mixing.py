"""Mix sources to target weights by repeating or thinning their documents.

Every source gets a target in words. A document is emitted floor(rate) times, where rate
is its source's target over its size, plus once more with a probability equal to the
fraction. A hash of the document decides, so reruns agree and no order matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.functions.ordering import global_position
from tirelake.session import materialize

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
_WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, weight``: sources by code point, null last, take the weights in turn."""
    placed = global_position(sizes, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    return placed.select("source", "source_size", turn.alias("weight"))


def targets(weighted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most ``max_repeats`` of its size.

    What the limit leaves over is shared anew by weight among the others, until no source
    is above it. Each round is one sum over the sources.
    """
    most, level = F.col("source_size") * float(max_repeats), None
    while True:
        full = F.lit(False) if level is None else most < F.lit(level) * F.col("weight")
        words, held, weight = weighted.agg(F.sum("source_size"), F.sum(F.when(full, most).otherwise(0.0)),
                                           F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        rest = (words - held) / weight if weight else 0.0
        if level is not None and rest <= level:
            return weighted.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))
        level = rest


def _taken(docs: DataFrame, weights: tuple[int, ...], max_repeats: int, seed: int) -> DataFrame:
    """``document`` with all its columns, its source's plan, and how many copies the mix takes."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sources = docs.select("source", size.alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    planned = targets(materialize(cycled_weights(sources, weights), "sources"), max_repeats)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The upper 53 bits of the hash make an even number from 0 to 1.
    even = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), size.alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    return (sized.join(planned, F.col("document.source").eqNullSafe(F.col("source")))
            .withColumn("copies", F.floor(rate) + (even < rate - F.floor(rate)).cast("long")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id, size, source, source_size, target, copies``.

    ``size`` counts words, ``copies`` how often the mix takes the document. Null and empty
    texts have size 0 and are never taken. A null source is a source of its own. Rows that
    agree in id and text are taken equally often.
    """
    needed = docs.select("doc_id", "source", "text")
    return _taken(needed, weights, max_repeats, seed).select("document.doc_id", "size", "source", "source_size", "target", "copies")


def repeat_to_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                      seed: int = 0) -> DataFrame:
    """The documents as the mix takes them: a row for each copy, with all columns."""
    taken = _taken(docs, weights, max_repeats, seed).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
