"""Mix sources towards target weights by budgets handed down a tree.

The levels of the tree are columns, such as domain, language and source.  A
token budget is split among a node's children by their weights.  A child that
has too few tokens takes what it has, and its siblings share the rest; only
what they cannot take goes back up.  Each leaf then fills its budget with whole
epochs and with the start of one more, in a seeded order of its documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.llm.common import read_documents, saved

BINS = 4096  # per leaf, of the order of its documents
MOST_LEAVES = 100_000  # of a tree whose budgets are split on one machine
LANGUAGE_WEIGHTS = {("en",): 5.0, ("de",): 2.0, ("fr",): 2.0, ("es",): 1.0}


def split_budget(budget: float, tokens: Mapping[tuple, int], weights: Mapping[tuple, float],
                 epochs: float) -> dict[tuple, float]:
    """The budget of each leaf (a path of level values) of the tree.

    ``weights`` is by the end of a path: the longest ending that it names holds,
    and 1 without one; only the ratio among siblings counts.
    """
    def weight(path: tuple) -> float:
        return next((weights[path[i:]] for i in range(len(path)) if path[i:] in weights), 1.0)

    def hand_down(path: tuple, amount: float, leaves: dict[tuple, int]) -> None:
        depth = len(path)
        if path in leaves:
            budgets[path] = amount
            return
        children: dict[tuple, dict[tuple, int]] = {}
        for leaf, n in leaves.items():
            children.setdefault(leaf[:depth + 1], {})[leaf] = n
        room = {c: epochs * sum(below.values()) for c, below in children.items()}
        open_, given = sorted(children, key=lambda c: room[c] / max(weight(c), 1e-12)), {}
        total = sum(map(weight, open_))
        for child in open_:  # those that run short come first; what they leave is shared by the rest
            given[child] = min(room[child], amount * weight(child) / total if total > 0 else 0.0)
            amount -= given[child]
            total -= weight(child)
        for child, below in children.items():
            hand_down(child, given[child], below)

    budgets: dict[tuple, float] = {}
    if tokens:
        hand_down((), min(budget, epochs * sum(tokens.values())), dict(tokens))
    return budgets


def split_large_budget(share: float, tokens: DataFrame, weights: Mapping[tuple, float], epochs: float) -> DataFrame:
    """What ``split_budget`` gives, for trees of any size.

    ``tokens`` has the levels from the top and then ``n``, the tokens of each
    leaf; ``budget`` is added.  Siblings with room r and weight w get min(r, w * x),
    where x is the largest of what is left, per weight, after each that runs short.
    """
    spark, names = tokens.sparkSession, [c for c in tokens.columns if c != "n"]
    total = tokens.agg(F.sum("n")).first()[0] or 0
    given = None
    for depth in range(1, len(names) + 1):
        path, above = names[:depth], names[:depth - 1]
        nodes = tokens.groupBy(*path).agg((F.sum("n") * F.lit(float(epochs))).alias("room"))
        nodes = nodes.join(given, above) if above else nodes.withColumn("amount", F.lit(float(min(share, epochs) * total)))
        found = []
        for length in range(depth, 0, -1):  # the longest ending that has a weight holds
            rows = [(*end, float(w)) for end, w in weights.items() if len(end) == length]
            if rows:
                found.append(f"weight_{length}")
                kind = ", ".join(f"{n} string" for n in path[-length:])
                nodes = nodes.join(spark.createDataFrame(rows, f"{kind}, {found[-1]} double"), path[-length:], "left")
        nodes = nodes.withColumn("weight", F.coalesce(*found, F.lit(1.0)))
        nodes = nodes.withColumn("ratio", F.col("room") / F.greatest("weight", F.lit(1e-12)))
        siblings = Window.partitionBy(*above)
        before = siblings.orderBy("ratio", path[-1]).rowsBetween(Window.unboundedPreceding, -1)
        onwards = siblings.orderBy(F.desc("ratio"), F.desc(path[-1])).rowsBetween(Window.unboundedPreceding, 0)
        nodes = (nodes.withColumn("left", F.col("amount") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
                 .withColumn("open", F.sum("weight").over(onwards))
                 .withColumn("each", F.max(F.when(F.col("open") > 0, F.col("left") / F.col("open"))).over(siblings)))
        share_of = F.least("room", F.col("weight") * F.coalesce("each", F.lit(0.0)))
        given = nodes.select(*path, share_of.alias("amount"))
    return tokens.join(given.withColumnRenamed("amount", "budget"), names)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float],
                share: float, epochs: float = 1.0, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The documents to train on, with ``mix_copies``, how often each is seen.

    ``levels`` names the tree's levels from the top with their columns, and
    ``share`` is the budget as a share of all tokens (by default, words).  All
    columns stay; those added start with ``mix_``.  A missing level value is a
    value of its own, texts without tokens cost nothing and follow the order
    like others, and rows without doc_id or with the same one stand together in it.
    """
    spark = documents.sparkSession
    names = [f"mix_{name}" for name in levels]
    rows = documents.withColumns({f"mix_{k}": F.coalesce(c.cast("string"), F.lit("")) for k, c in levels.items()}
                                 | {"mix_tokens": word_count(F.col("text")) if tokens is None else tokens})
    tokens_of = rows.groupBy(*names).agg(F.sum("mix_tokens").alias("n"))
    sizes = {tuple(r)[:-1]: r[-1] for r in tokens_of.take(MOST_LEAVES + 1)}
    if len(sizes) > MOST_LEAVES:
        n = F.greatest("n", F.lit(1))
        whole = F.floor(F.col("budget") / n)
        leaves = saved(split_large_budget(share, saved(tokens_of), weights, epochs).select(
            *names, whole.cast("int").alias("mix_whole"), (F.col("budget") - whole * n).alias("mix_rest")))
    else:
        budgets = split_budget(share * sum(sizes.values()), sizes, weights, epochs)
        plan = [(*leaf, int(budgets[leaf] // max(n, 1)), float(budgets[leaf] - budgets[leaf] // max(n, 1) * n))
                for leaf, n in sizes.items()]
        kind = ", ".join(f"{n} string" for n in names)
        leaves = F.broadcast(spark.createDataFrame(plan, f"{kind}, mix_whole int, mix_rest double"))

    order = F.xxhash64(F.lit(seed), "mix_whole", "doc_id")  # another order for each epoch
    rows = (rows.join(leaves, names)
            .withColumn("mix_order", order)
            .withColumn("mix_bin", F.shiftright("mix_order", 52).cast("int") + BINS // 2))
    bins = rows.groupBy(*names, "mix_bin", "mix_rest").agg(F.sum("mix_tokens").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*names).orderBy("mix_bin"))
    cut = (bins.withColumn("upto", upto).where("upto > mix_rest").groupBy(*names)
           .agg(F.min(F.struct("mix_bin", (F.col("mix_rest") - F.col("upto") + F.col("n")).alias("room"))).alias("mix_cut")))
    rows = rows.join(cut if len(sizes) > MOST_LEAVES else F.broadcast(cut), names, "left")
    edge = F.coalesce(F.col("mix_cut.mix_bin"), F.lit(BINS))
    # Only the bin in which the budget ends needs an order of rows.  The last document is in if half of it fits.
    within = Window.partitionBy(*names).orderBy("mix_order").rangeBetween(Window.unboundedPreceding, 0)
    ends = (rows.where(F.col("mix_bin") == edge)
            .withColumn("mix_copies", F.col("mix_whole") + ((F.col("mix_rest") > 0) & (
                F.sum("mix_tokens").over(within) - F.col("mix_tokens") / 2 <= F.col("mix_cut.room"))).cast("int")))
    others = rows.where(F.col("mix_bin") != edge).withColumn(
        "mix_copies", F.col("mix_whole") + ((F.col("mix_bin") < edge) & (F.col("mix_rest") > 0)).cast("int"))
    return others.unionByName(ends).where("mix_copies > 0").drop(
        "mix_whole", "mix_rest", "mix_order", "mix_bin", "mix_cut")


def corpus_levels() -> dict[str, Column]:
    """Domain (short or long form), language and source of a document."""
    return {"domain": F.when(F.coalesce(F.octet_length("text"), F.lit(0)) < 2000, "short").otherwise("long"),
            "language": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents fill a budget of nine tenths of all words, English half of it, twice at most."""
    documents = read_documents(spark, data_dir, "doc_id", "text", "lang", "source")
    return mix_sources(documents, corpus_levels(), LANGUAGE_WEIGHTS, share=0.9, epochs=2.0).drop("text", "lang", "source")
