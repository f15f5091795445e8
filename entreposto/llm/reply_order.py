"""Sort messages into threaded (depth-first) order, for threads of any depth or width.

For a typical discussion, the keys are collected into one row and sorted by their paths from the
root. Larger discussions are never loaded into a single task. They use an Euler tour, which enters
and exits each message once. Each step's predecessor is derived from siblings and children alone,
and pointer doubling then computes its distance from the start (Tarjan and Vishkin, 1985).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_agg,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from entreposto.operators.frames import union_by_name, with_parsed
from entreposto.operators.joins import lookup
from entreposto.operators.numbering import number_rows
from entreposto.scratch import materialize

MAX_COLLECTED_MESSAGES = 1024


def order_replies(
    links: DataFrame,
    discussion_key: Column,
    max_collected_messages: int = MAX_COLLECTED_MESSAGES,
) -> DataFrame:
    """Order a forest of unique, sortable ``message`` keys, each with a smaller ``parent`` or null.

    Adds the thread's ``root`` and the message's zero-based ``depth`` and ``position``. Positions
    follow a pre-order traversal, with siblings sorted by key.

    ``discussion_key`` must be the same for all messages in a thread. Discussions with more than
    ``max_collected_messages`` messages are distributed across tasks, with identical results.
    """
    links = materialize(links.withColumn("discussion", xxhash64(discussion_key)))
    sizes = links.groupBy("discussion").count()
    large = materialize(sizes.filter(col("count") > max_collected_messages))
    ordered_dfs = [_order_by_paths(lookup(links, large, "discussion", "left_anti"))]
    if not large.isEmpty():
        ordered_dfs.append(
            _order_by_pointer_doubling(lookup(links, large, "discussion", "left_semi"))
        )
    return union_by_name(ordered_dfs).drop("discussion")


def _order_by_paths(links: DataFrame) -> DataFrame:
    """Order messages by root-to-message paths of indices into the sorted discussion."""
    members = col("members")

    def add_path(acc: Column, member: Column) -> Column:
        prefix = get(
            acc, array_position(members["message"], member["parent"]).cast("int") - 1
        )
        return concat(acc, array(array_append(coalesce(prefix, array()), size(acc))))

    def resolve_position(path: Column, index: Column) -> Column:
        return struct(
            members[element_at(path, -1)].alias("member"),
            members[path[0]]["message"].alias("root"),
            (size(path) - 1).cast("long").alias("depth"),
            (index + 1 - array_position("walk", F.slice(path, 1, 1))).alias("position"),
        )

    member = struct("message", *links.drop("message").columns)
    collected = links.groupBy("discussion").agg(
        sort_array(array_agg(member)).alias("members")
    )
    paths = aggregate(members, array().cast("array<array<int>>"), add_path)
    positions = with_parsed(collected, walk=sort_array(paths)).select(
        inline(transform("walk", resolve_position))
    )
    return positions.select("member.*", "root", "depth", "position")


def _order_by_pointer_doubling(links: DataFrame) -> DataFrame:
    nodes, _ = number_rows(links, ["parent", "message"], "number")
    steps = materialize(_build_euler_tour(nodes))
    resolved = []
    is_unresolved = col("root").isNull()
    is_entry = col("step") > 0
    while not steps.filter(is_unresolved & is_entry).isEmpty():
        predecessors = union_by_name([*resolved, steps]).select(
            col("step").alias("before"),
            struct("before", "root", "entered", "net").alias("far"),
        )
        resolved.append(steps.filter(~is_unresolved))
        steps = materialize(
            steps.filter(is_unresolved)
            .join(predecessors, "before")
            .select(
                "step",
                "far.before",
                "far.root",
                (col("entered") + col("far.entered")).alias("entered"),
                (col("net") + col("far.net")).alias("net"),
            )
        )
    entries = (
        union_by_name([*resolved, steps])
        .filter(is_entry)
        .withColumnRenamed("step", "number")
    )
    positions = entries.selectExpr(
        "number", "root", "net - 1 AS depth", "entered - 1 AS position"
    )
    return nodes.join(positions, "number").drop("number")


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build an Euler tour in which step ``n`` enters message ``n`` and step ``-n`` exits it.

    Siblings must be numbered consecutively. Each step tracks the messages ``entered`` and the
    ``net`` depth change since its predecessor (``before``). A step whose span reaches the start of
    the tour has a ``root`` and no predecessor.
    """
    child_ranges = (
        nodes.filter(col("parent").isNotNull())
        .groupBy(col("parent").alias("message"))
        .agg(F.min("number").alias("eldest"), F.max("number").alias("youngest"))
    )
    parents = nodes.join(child_ranges, "message").select("number", "eldest", "youngest")
    number = col("number")
    one = lit(1).cast("long")
    is_reply = col("parent").isNotNull()
    linked_nodes = nodes.join(parents.drop("eldest"), "number", "left").join(
        parents.selectExpr("eldest AS number", "number AS eldest_of"), "number", "left"
    )
    entry_step = struct(
        number.alias("step"),
        when(is_reply, coalesce("eldest_of", 1 - number)).alias("before"),
        when(~is_reply, col("message")).alias("root"),
        one.alias("entered"),
        one.alias("net"),
    )
    exit_step = struct(
        (-number).alias("step"),
        coalesce(-col("youngest"), number).alias("before"),
        lit(None).cast(nodes.schema["message"].dataType).alias("root"),
        (one - 1).alias("entered"),
        (-one).alias("net"),
    )
    return linked_nodes.select(inline(array(entry_step, exit_step)))
