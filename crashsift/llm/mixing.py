"""Mixing sources to target weights, to the exact number of words.

Every document gets a random place in its source, fixed by a hash of its id. A source
gives its documents in that order until its budget is spent; the last one is cut at the
word where the budget ends, and a source smaller than its budget starts over.

The places are hash values, so equal ranges of them hold about equally many documents.
Documents are ordered within such ranges only, and running totals over the ranges say
where each begins. No task sees a whole source, however large.

Defined results: null and empty texts have size 0 and are never taken; a null source is a
source of its own, the last in order; repeated rows are taken or left each by itself;
without any words every target is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.llm.quality import words_of
from crashsift.llm.texts import row_key
from crashsift.operators.ordering import with_global_index
from crashsift.session import checkpoint_root, spread

MAX_REPEATS = 3
#: Documents that one range of places holds on average.
RANGE_DOCS = 2_000


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the total size, shared out by weight.

    No target exceeds ``max_repeats`` times its source; what is cut off goes to the others by
    weight. Each round is one small aggregate, and only the price of a unit of weight
    is passed on. It only rises, so the rounds end once no further source is cut.
    """
    cap = F.lit(max_repeats) * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    price = -1.0
    while True:
        full = cap <= F.lit(price) * F.col("weight")
        row = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (row[0] or 0)) / row[1] if row[1] else price
        if raised <= price or not total:
            break
        price = raised
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(max(price, 0.0)) * F.col("weight")))


def weights_in_turn(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give (source, ...) the weights in turn, in order of the source's name, null last."""
    order = [F.col("source").isNull().asc(), F.col("source").asc()]
    ranked = with_global_index(sources, order, "_rank")
    turn = F.pmod("_rank", F.lit(len(weights))).cast("int")
    return ranked.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("_rank").checkpoint()


def mix_sources(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to ``sized`` (doc_id, source, size).

    ``sources`` has (source, source_size, target). ``taken`` counts the words that the mix
    takes from the document, repeats included.
    """
    docs = sized.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    ranges = 1 << max(0, docs // RANGE_DOCS).bit_length()
    place = F.xxhash64("doc_id", F.lit("place in the mix"))
    placed = sized.withColumn("_place", place).withColumn("_range", F.floor((F.col("_place") / 2.0**64 + 0.5) * ranges))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        placed.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
        .withColumn("_begin", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .join(sources.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
        .select(F.col("source").alias("_name"), F.col("_range").alias("_at"), "_begin", "source_size", "target")
    )
    within = Window.partitionBy("source", "_range").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("bigint")
    whole = F.floor(budget / F.greatest("source_size", F.lit(1)))
    rest = budget - whole * F.col("source_size") - F.col("_begin") - F.col("_ahead")
    return (
        placed.withColumn("_ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(begins, F.col("source").eqNullSafe(F.col("_name")) & (F.col("_range") == F.col("_at")))
        .withColumn("taken", (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("bigint"))
        .drop("_place", "_range", "_name", "_at", "_begin", "_ahead")
    )


def plan_mix(docs: DataFrame, weights: tuple[float, ...], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of ``docs``; sizes are in words."""
    checkpoint_root(docs.sparkSession)
    sized = (
        spread(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.col(text_col).alias("_text")))
        .select("doc_id", "source", F.size(words_of(F.col("_text"))).cast("bigint").alias("size"))
        .checkpoint(eager=True)
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sized, source_targets(weights_in_turn(totals, weights)))


def mix(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """The mixed corpus; rows without an id take part like all others."""
    plan = plan_mix(docs.select(row_key().alias("doc_id"), "text", "source"), weights)
    return apply_mix(docs, plan, row_key())


def apply_mix(docs: DataFrame, plan: DataFrame, id_col: str | Column = "doc_id") -> DataFrame:
    """The mixed corpus, in the columns of ``docs``: one row for each time a document is taken.

    A document cut by the budget keeps its first words, a blank between them; its ``n_chars``, if any, follows.
    ``id_col`` is what the plan was made with; a row with null there is not taken. Rows that
    share an id are all taken as often as the one of which most is taken. Input columns may have any names.
    """
    most = F.max(F.struct("taken", "size")).alias("most")
    taken = plan.where("taken > 0").groupBy("doc_id").agg(most).select("doc_id", "most.*")
    rows = docs.select((F.col(id_col) if isinstance(id_col, str) else id_col).alias("doc_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    start = F.array_join(F.slice(words_of(F.col("row.text")), F.lit(1), F.greatest(F.col("left"), F.lit(0)).cast("int")), " ")
    rows = rows.withColumn("left", left).withColumn("cut", F.when(F.col("left") < F.col("size"), start))
    changed = {"text": F.coalesce("cut", "row.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("cut"), F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
