"""Copy lineage: trace copied objects back to their original uploads."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.sequence import running_max
from feedgate.operators.skew import salted_join
from feedgate.store.objects import read_events
from feedgate.workspace import materialize

_COPY_COLUMNS = ("event_id", "path")


def link_copies_to_parents(events: DataFrame) -> DataFrame:
    """Link each copy to its parent: the latest preceding event on its source path, if that event is a write.

    A copy without a parent links to itself. ``settled`` is false when the parent is also a copy.
    """
    # Emit one row per event for the path it modified, plus one row per copy for the path it read.
    # A copy's read sorts before its write, so copying a file onto itself does not create a cycle.
    accesses = (
        events.drop("size_bytes")
        .distinct()
        .selectExpr(
            "* EXCEPT (source_path)",
            """inline(filter(
            array(struct(path AS object, true AS changes), struct(source_path AS object, false AS changes)),
            entry -> entry.changes OR operation = 'copy'))""",
        )
    )
    # Copies with a null source path get their own group, which has no modifications and so yields no parent.
    keyed = accesses.withColumns(
        {"known": F.isnotnull("object"), "object": F.expr("coalesce(object, '')")}
    )
    change = F.expr("if(changes, struct(happened_at, event_id, operation), NULL)")
    timeline = running_max(
        keyed,
        ["known", "object"],
        ["happened_at", "event_id", "changes"],
        change,
        "before",
    )
    return (
        timeline.filter("NOT changes")
        .selectExpr(
            "*", "coalesce(before.operation IN ('put', 'copy'), false) AS has_parent"
        )
        .selectExpr(
            *_COPY_COLUMNS,
            "if(has_parent, before.event_id, event_id) AS root_event_id",
            "if(has_parent, object, path) AS root_path",
            "int(has_parent) AS hops",
            "has_parent AND before.operation = 'put' AS traced",
            "traced OR NOT has_parent AS settled",
        )
    )


def trace_copy_lineage(events: DataFrame) -> DataFrame:
    """Return each copy's root event, the number of ``hops`` to it and whether the root is an upload.

    Uses pointer jumping: each iteration replaces an unresolved copy's pointer with its target's pointer,
    doubling the distance covered. A chain of length n takes log2(n) iterations, and resolved copies are
    not rewritten.
    """
    resolved_dfs: list[DataFrame] = []
    links = link_copies_to_parents(events)
    while True:
        observation = Observation()
        links = materialize(
            links.observe(observation, F.expr("count_if(NOT settled) AS pending"))
        )
        all_copies = reduce(DataFrame.union, resolved_dfs, links)
        if not observation.get["pending"]:
            return all_copies.drop("settled")
        pointers = all_copies.selectExpr(
            "event_id AS root_event_id",
            "struct(root_event_id, root_path, hops, traced, settled) AS onward",
        )
        resolved_dfs.append(links.filter("settled"))
        links = salted_join(
            links.filter("NOT settled"), pointers, ["root_event_id"], ["event_id"]
        ).selectExpr(
            *_COPY_COLUMNS,
            "onward.root_event_id",
            "onward.root_path",
            "hops + onward.hops AS hops",
            "onward.traced",
            "onward.settled",
        )


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every dated, renamed or relayed copy to its origin through any number of intermediate copies."""
    return trace_copy_lineage(read_events(spark, data_dir))
