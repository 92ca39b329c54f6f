"""Topologically sort the calls in chat logs using only DataFrame functions.

A call is placed after its last-logged transitive dependency, its `anchor`. Its `depth` is the length of the
longest dependency chain to that anchor. Sorting by both preserves the log order as much as possible.

Both are computed by policy iteration. Each call selects one of its dependencies, and pointer doubling measures
the resulting chains in a number of passes logarithmic in their length. Each call then switches to the dependency
that sorts last, and this repeats until convergence. No row holds more than one dependency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.operators.rows import join_skewed_lookup
from rainledger.sources.storage import staged

_CALL = ["conversation", "called"]


def topological_moves(needs: DataFrame) -> DataFrame:
    """Return `move` and `is_cyclic` for each call that must move or breaks a cycle. Other calls are omitted.

    Each row of `needs` is an edge: within a `conversation`, the call logged at `called` depends on the one at
    `needed`. All three columns must be non-null. Each cycle is broken by dropping a dependency of a call that was
    logged last in some cycle, and that call is flagged `is_cyclic`. Duplicate rows have no effect, and empty
    input gives an empty result.
    """
    called = F.col("called")
    needed = F.col("needed")
    is_cyclic = F.col("is_cyclic")
    candidate_move = _move_struct(
        F.coalesce("move.anchor", needed), F.coalesce("move.depth", F.lit(0)) + 1
    )
    updated_columns = {
        "offer": candidate_move,
        "is_cyclic": is_cyclic | (candidate_move["anchor"] == called),
    }
    best_move_aggs = [
        F.max(F.when(~is_cyclic, F.col("offer"))).alias("move"),
        F.max(is_cyclic).alias("is_cyclic"),
    ]
    latest_dependency = F.max(F.struct("offer", "needed"))["needed"].alias("needed")
    needs = needs.select(
        *_CALL,
        needed,
        _move_struct(needed, 1).alias("offer"),
        F.lit(False).alias("is_cyclic"),
    )
    # Placing calls after their direct dependencies resolves most logs without traversing any chains.
    moves = staged(
        needs.filter(needed > called).groupBy(*_CALL).agg(F.max("offer").alias("move"))
    )
    while True:
        joined = needs.join(
            moves.withColumnRenamed("called", "needed"),
            ["conversation", "needed"],
            "left",
        )
        needs = joined.withColumns(updated_columns).drop("move")
        new_moves = staged(
            needs.filter(is_cyclic | (F.col("offer.anchor") > called))
            .groupBy(*_CALL)
            .agg(*best_move_aggs)
        )
        if (
            new_moves.filter(F.isnotnull("move"))
            .join(moves, [*_CALL, "move"], "left_anti")
            .isEmpty()
        ):
            return new_moves
        needs = staged(
            join_skewed_lookup(
                needs,
                new_moves.select("conversation").distinct(),
                ["conversation"],
                "left_semi",
            )
        )
        moves = _resolve_chain_moves(
            needs.filter(~is_cyclic).groupBy(*_CALL).agg(latest_dependency)
        )


def _resolve_chain_moves(selected_edges: DataFrame) -> DataFrame:
    """Compute moves for calls with one dependency each, doubling the distance of the `needed` pointer per pass.

    Stops when no jump finds a later anchor, since no longer jump could. Going around a cycle again finds none,
    so the loop also terminates on cyclic input.
    """
    called, needed = F.col("called"), F.col("needed")
    chains = selected_edges.withColumn(
        "move",
        F.when(needed > called, _move_struct(needed, 1)).otherwise(
            _move_struct(called, 0)
        ),
    )
    has_later_anchor = F.coalesce(
        F.col("ahead.move.anchor") > F.col("move.anchor"), F.lit(False)
    ).alias("gains")
    jump_length = 1
    while True:
        jump_targets = chains.select(
            "conversation",
            called.alias("needed"),
            F.struct("needed", "move").alias("ahead"),
        )
        extended_move = _move_struct(
            F.col("ahead.move.anchor"), F.col("ahead.move.depth") + jump_length
        )
        move = (
            F.when(has_later_anchor, extended_move)
            .otherwise(F.col("move"))
            .alias("move")
        )
        joined = chains.join(jump_targets, ["conversation", "needed"], "left")
        chains = staged(joined.select(*_CALL, "ahead.needed", move, has_later_anchor))
        if chains.filter("gains").isEmpty():
            return chains.filter(F.col("move.depth") > 0).select(*_CALL, "move")
        jump_length *= 2


def _move_struct(anchor: Column, depth: Column | int) -> Column:
    return F.struct(anchor.alias("anchor"), F.lit(depth).cast("long").alias("depth"))
