"""Mix sources to target weights by pivotal dependent rounding, using only Spark built-ins.

A source's target determines the expected number of copies of each of its documents, e.g. 1.4. The
integer part is assigned directly. The fractional part is rounded by randomly transferring mass
(expected words) between pairs of documents until one of the two is fully selected or rejected
(Deville and Tillé, 1998). This preserves both each document's expectation and the source's
total, so a source misses its target by less than one document. The pairwise steps run as a tree
aggregation in which each node passes its one undecided document to its parent, so a task processes
only one node at a time regardless of source size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from saleclock.llm.columns import text_or_empty, deterministic_uniform, split_words
from saleclock.operators.ranking import assign_range_ids, add_row_numbers
from saleclock.scratch import materialize

FAN_IN = 512


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute the `size` in words per `doc_id` and `source`, materialized so texts are read once.

    A null text has no words. Null is a valid id and a valid source. Rows with the same id and source
    are treated as one document of their total size, so they get the same number of copies. Other
    columns are ignored.
    """
    size = F.sum(F.size(split_words(text_or_empty()))).alias("size")
    source = col("source").cast("string").alias("source")
    return materialize(docs.groupBy("doc_id", source).agg(size))


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    order = [asc_nulls_last("source")]
    sources = assign_range_ids(sizes.select("source").distinct(), order)
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    return add_row_numbers(sources, [], order, "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Plan the number of copies of each document in the output of `compute_document_sizes`.

    Adds `source_size`, the source's `target`, `copies` and the sampled word count `taken`.

    A budget of `scale` times the total word count is allocated to sources by `weight`. Each source
    is capped at `max_copies` times its size, and the excess is redistributed among the rest.
    Sources without a positive weight and documents without words get no copies. The result depends
    on the seed, but not on row order or partitioning. Empty input produces empty output.
    """
    sources = _compute_sampling_rates(sizes, weights, scale, max_copies)
    with_rates = _join_null_safe(sizes, sources, ["source"])
    fractions = with_rates.withColumn("share", col("rate") % 1).where(
        "size > 0 AND share > 0"
    )
    max_source_docs = sources.agg(F.max("documents")).first()[0] or 0
    rounded_up = _pivotal_sample(fractions, max_source_docs, seed, fan_in).withColumn(
        "extra", lit(1)
    )
    copies = expr("if(size > 0, floor(rate) + coalesce(extra, 0), 0)").cast("int")
    return _join_null_safe(with_rates, rounded_up, ["doc_id", "source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row according to its `copies` from `plan_mix`, with all columns unchanged."""
    source = col("source").cast("string").alias("source")
    rows = docs.select("doc_id", source, struct("*").alias("row"))
    with_copies = _join_null_safe(
        rows, plan.select("doc_id", "source", "copies"), ["doc_id", "source"]
    )
    return with_copies.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` word count and the sampling `rate` needed to reach it."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    sources = materialize(
        _join_null_safe(totals, source_weights, ["source"]).withColumn("weight", weight)
    )

    limit = col("source_size") * float(max_copies)
    target = least(
        limit, col("weight") * _solve_words_per_weight(sources, limit, scale)
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _solve_words_per_weight(sources: DataFrame, limit: Column, scale: float) -> float:
    """Solve for the words per unit weight that fill the budget, capping each source at `limit`."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= limit
        remaining_budget = F.sum("source_size") * scale - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        estimate_df = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        )
        estimate = estimate_df.first()[0] or 0.0
        if estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _pivotal_sample(
    fractions: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the `doc_id` and `source` of documents whose fractional `share` is rounded up."""
    n_leaves = ceil(col("documents") / fan_in)
    nodes = fractions.select(
        "source",
        pmod(xxhash64("doc_id", lit(seed)), n_leaves).alias("node"),
        struct("doc_id", "size", (col("share") * col("size")).alias("mass")).alias(
            "open"
        ),
    )
    selections, depth = [], 0
    while depth == 0 or fan_in**depth < max_source_docs:
        depth += 1
        candidates = sort_array(collect_list("open")).alias("entrants")
        outcome = _run_pivotal_round(
            col("entrants"), xxhash64(lit(seed), lit(depth), "source")
        )
        round_results = materialize(
            nodes.groupBy("source", "node")
            .agg(candidates)
            .select("source", "node", outcome)
        )
        selections.append(
            round_results.select(explode("outcome.won").alias("doc_id"), "source")
        )
        nodes = round_results.selectExpr(
            "source", f"node div {fan_in} AS node", "outcome.open"
        )

    final_draw = deterministic_uniform(lit(seed), "source", "open.doc_id")
    final_selection = nodes.where(final_draw * col("open.size") < col("open.mass"))
    return reduce(
        DataFrame.union, selections, final_selection.select("open.doc_id", "source")
    )


def _run_pivotal_round(candidates: Column, seed: Column) -> Column:
    """Return a node's `outcome`: the selected ids (`won`) and the undecided document (`open`)."""

    def build_state(undecided: Column, mass: Column, selected_ids: Column) -> Column:
        return struct(
            undecided.withField("mass", mass).alias("open"), selected_ids.alias("won")
        )

    def resolve_pair(acc: Column, candidate: Column) -> Column:
        pivot, selected_ids = acc["open"], acc["won"]
        total_mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            selected_state = build_state(
                donor,
                total_mass - receiver["size"],
                concat(selected_ids, array(receiver["doc_id"])),
            )
            return when(total_mass >= receiver["size"], selected_state).otherwise(
                build_state(receiver, total_mass, selected_ids)
            )

        # The pivot's mass moves to one of these bounds, with odds that preserve its expectation.
        max_mass = least(pivot["size"], total_mass)
        min_mass = greatest(total_mass - candidate["size"], lit(0))
        pivot_receives = (
            deterministic_uniform(seed, candidate["doc_id"]) * (max_mass - min_mass)
            < pivot["mass"] - min_mass
        )
        return when(pivot_receives, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = build_state(
        candidates[0], candidates[0]["mass"], F.slice(candidates["doc_id"], 1, 0)
    )
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, resolve_pair
    ).alias("outcome")


def _join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join on `join_keys` using null-safe equality."""
    right_aliases = {name: f"their_{name}" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, "left").drop(
        *right_aliases.values()
    )
