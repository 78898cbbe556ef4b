"""Choose documents so that sources meet target weights.

A token budget is handed down a tree of domain, language and source.  A node
that lacks text leaves its shortage to its siblings; only what a whole branch
lacks moves further up.  Each source then gives whole epochs of its documents
and the beginning of one more, in an order drawn for that epoch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.common import stored

LEVELS = ("domain", "language", "source")
# Documents whose running token count is taken in one sorted run.
RUN = 20_000


@dataclass(frozen=True)
class Targets:
    """Weights of nodes by name at each level; a name not listed has weight 1."""

    domain: dict[str, float] = field(default_factory=dict)
    language: dict[str, float] = field(default_factory=dict)
    source: dict[str, float] = field(default_factory=dict)

    def weight(self, level: str) -> Column:
        listed = getattr(self, level)
        found = F.lit(None).cast("double")
        for name, value in listed.items():
            found = F.when(F.col(level) == name, F.lit(float(value))).otherwise(found)
        return F.coalesce(found, F.lit(1.0))


def word_count(text: Column) -> Column:
    """The number of words of `text`, parted by ASCII white space; 0 for null."""
    # With white space before and a word after the text, its ends need no care.
    framed = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ."))
    return (F.size(F.split(framed, r"\s+")) - 2).cast("long")


def allot(leaves: DataFrame, targets: Targets, budget_share: float, max_epochs: int) -> DataFrame:
    """`leaves` (the level columns, `tokens`) with the tokens that each is to give, as `budget`.

    Children share their parent's budget by weight, none above what it can
    give in `max_epochs` epochs.  Nodes of weight 0 give nothing.
    """
    nodes = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    for level in LEVELS:
        nodes = nodes.withColumn(f"{level}_weight", targets.weight(level))
    nodes = nodes.withColumn("room", F.when(F.least(*[f"{x}_weight" for x in LEVELS]) > 0, F.col("room")).otherwise(0.0))
    everything = Window.partitionBy(F.lit(0))
    nodes = nodes.withColumn("budget", F.least(F.sum("tokens").over(everything) * budget_share, F.sum("room").over(everything)))
    for depth, level in enumerate(LEVELS):
        above, here = list(LEVELS[:depth]), list(LEVELS[: depth + 1])
        children = nodes.groupBy(*here).agg(F.sum("room").alias("room"), F.first(f"{level}_weight").alias("weight"), F.first("budget").alias("above"))
        siblings = Window.partitionBy(*above) if above else everything
        by_need = siblings.orderBy(F.col("room") / F.greatest("weight", F.lit(1e-12)), level)
        full = F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        children = (
            children.where(F.col("room") > 0)
            # With the children before this one full, so much is left for each unit of weight.
            .withColumn("level_at", (F.col("above") - full) / open_weight)
            .withColumn("level_at", F.max("level_at").over(siblings))
            .select(*[F.col(x).alias(f"at_{x}") for x in here], F.least("room", F.col("weight") * F.col("level_at")).alias("given"))
        )
        same = reduce(and_, [F.col(x).eqNullSafe(F.col(f"at_{x}")) for x in here])
        nodes = nodes.join(children, same, "left").withColumn("budget", F.coalesce("given", F.lit(0.0))).select(*nodes.columns)
    return nodes.select(*LEVELS, "tokens", "documents", "budget")


def _draw(epochs: Column, mark: Column) -> Column:
    """A document's place in the order of the epoch after `epochs` whole ones."""
    return F.xxhash64(epochs, mark)


def last_draws(rows: DataFrame) -> DataFrame:
    """`leaf, last`: the last draw whose documents, with all before it, fit into the leaf's `rest`.

    `rows` has `leaf, tokens, mark` of each document and `epochs, rest, runs`
    of its leaf.  The order is cut into runs that are summed first; only the
    run in which the tokens end is sorted, so no task sorts a whole source.
    """
    draw = _draw(F.col("epochs"), F.col("mark"))
    run = F.least(F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("runs")).cast("int"), F.col("runs") - 1)
    placed = rows.withColumn("draw", draw).withColumn("run", run).select("leaf", "run", "draw", "tokens", "rest")
    runs = placed.groupBy("leaf", "run", "rest").agg(F.sum("tokens").alias("held"), F.max("draw").alias("draw"))
    runs = runs.withColumn("upto", F.sum("held").over(Window.partitionBy("leaf").orderBy("run")))
    whole = runs.where(F.col("upto") <= F.col("rest")).select("leaf", "draw")
    before = F.col("upto") - F.col("held")
    ending = runs.where((F.col("upto") > F.col("rest")) & (before <= F.col("rest"))).select("leaf", "run", before.alias("before"))
    within = F.sum("tokens").over(Window.partitionBy("leaf", "run").orderBy("draw"))
    partly = placed.join(ending, ["leaf", "run"]).withColumn("upto", F.col("before") + within).where(F.col("upto") <= F.col("rest"))
    return whole.unionByName(partly.select("leaf", "draw")).groupBy("leaf").agg(F.max("draw").alias("last"))


def mix(
    docs: DataFrame,
    domain: Column,
    targets: Targets,
    budget_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 0,
    language: str = "lang",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """`docs` with a struct column `mix`: the document's leaf, `tokens` and `copies`.

    `copies` is how often the document is to be used; 0 leaves it out.  The
    budget is `budget_share` of all tokens (white-space separated words).
    Null names of a level form a branch of their own.  Texts without words
    cost nothing and follow their place in the order.  Repeated rows count
    each and get equal results.  A column named `mix` in the input is replaced.
    """
    names = [name for name in docs.columns if name != "mix"]
    levels = [domain.alias("domain"), F.col(language).alias("language"), F.col(source).alias("source")]
    # JSON leaves null names out, so they differ from empty ones.
    leaf = F.to_json(F.struct(*levels)).alias("leaf")
    mark = F.xxhash64(F.lit(seed), *[F.col(name) for name in names]).alias("mark")
    marked = docs.withColumn("mix", F.struct(*levels, leaf, word_count(F.col(text)).alias("tokens"), mark))
    rows = stored(marked.select("mix.*"), "mix-tokens")
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents"))
    budgets = allot(leaves, targets, budget_share, max_epochs)
    budgets = stored(
        budgets.withColumn("epochs", F.floor(F.col("budget") / F.greatest("tokens", F.lit(1))).cast("int"))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
        .withColumn("runs", F.ceil(F.col("documents") / RUN).cast("int"))
        .select(F.to_json(F.struct(*LEVELS)).alias("leaf"), "epochs", "rest", "runs"),
        "mix-budgets",
    )
    cuts = last_draws(rows.select("leaf", "tokens", "mark").join(budgets, "leaf"))
    # One row per source, so the documents themselves need no shuffle.
    plan = stored(budgets.join(cuts, "leaf", "left").select("leaf", "epochs", "last"), "mix-plan")
    taken = F.coalesce(_draw(plan["epochs"], marked["mix"]["mark"]) <= plan["last"], F.lit(False)).cast("int")
    chosen = F.struct(*[marked["mix"][x].alias(x) for x in (*LEVELS, "tokens")], (plan["epochs"] + taken).alias("copies"))
    return marked.join(plan, marked["mix"]["leaf"] == plan["leaf"]).select(*[marked[name] for name in names], chosen.alias("mix"))
