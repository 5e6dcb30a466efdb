"""Replay direct writes to design templates, enforcing the unique constraint on (name, version).

Whether a (name, version) pair is available depends on which earlier writes were rejected, so this requires a sequential
fold. Templates can only conflict if they are transitively linked by shared names, so each connected component (a
``family``) is folded independently.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    lit,
    map_concat,
    map_filter,
    sort_array,
    substr,
    when,
)

from cardmill.functions.predicates import is_operation
from cardmill.model.feeds import CHANGE_ORDER
from cardmill.model.tables import TEMPLATES
from cardmill.operators.blocks import Blocks
from cardmill.operators.fold import StateMachine, fold_by_key
from cardmill.operators.graphs import connected_components
from cardmill.operators.relational import lookup_join, union_all
from cardmill.operators.timeline import Timeline
from cardmill.processing.merging import build_stored_images, with_images
from cardmill.processing.payloads import written_value
from cardmill.session import materialize


class TemplateWrite(NamedTuple):
    """Fold input for one change. Like the state, ``stored_family`` holds flattened (id, name, version) triples."""

    operation: str
    record_id: str
    written_name: str | None
    written_version: str | None
    is_in_use: bool | None
    stored_family: list[str] | None


def _try_apply_write(state: tuple, write: TemplateWrite) -> tuple[tuple, tuple]:
    keys_by_id = dict(zip(state[::3], zip(state[1::3], state[2::3])))
    old_key = keys_by_id.pop(write.record_id, None)
    if (old_key is None) != (write.operation == "INSERT"):
        return state, ("NOT_FOUND" if old_key is None else "ALREADY_PRESENT",)
    if write.operation != "DELETE":
        written_key = (write.written_name, write.written_version)
        new_key = tuple(
            current if value is None else value
            for current, value in zip(old_key or written_key, written_key)
        )
        if new_key != old_key and new_key in keys_by_id.values():
            return state, ("NAME_AND_VERSION_TAKEN",)
        keys_by_id[write.record_id] = new_key
    elif write.is_in_use:
        return state, ("STILL_IN_USE",)
    return tuple(
        value
        for record_id, key in sorted(keys_by_id.items())
        for value in (record_id, *key)
    ), (None,)


def _prepare_template_writes(changes: DataFrame) -> DataFrame:
    name, version = map(written_value, TEMPLATES.pick("template_name", "version"))
    return changes.withColumns(
        {"written_name": name, "written_version": version.cast("string")}
    )


TEMPLATE_MACHINE = StateMachine(
    _prepare_template_writes,
    TemplateWrite,
    "refusal string",
    lambda write: tuple(write.stored_family or ()),
    _try_apply_write,
)


def _find_template_families(template_names: DataFrame) -> DataFrame:
    """Group (record_id, name) rows into connected components and return (record_id, family).

    Name nodes sort before template nodes, so a family is always identified by a name node.
    """
    edges = template_names.dropna().select(
        concat(lit("t"), "record_id").alias("a"), concat(lit("n"), "name").alias("b")
    )
    template_nodes = connected_components(edges.distinct()).filter(
        col("node").startswith("t")
    )
    return template_nodes.select(
        substr("node", lit(2)).alias("record_id"), col("component").alias("family")
    )


def replay_template_changes(
    accepted_changes: DataFrame, templates: DataFrame, designs: DataFrame
) -> DataFrame:
    """Replay template changes as in ``replay_changes``. Updates always overwrite ``updated_at`` with ``changed_at``."""
    stored = templates.select(
        col("template_id").alias("record_id"),
        col("template_name").alias("name"),
        "version",
    )
    incoming_names = _prepare_template_writes(accepted_changes).select(
        "record_id", col("written_name").alias("name")
    )
    families = _find_template_families(
        union_all([stored.drop("version"), incoming_names])
    )
    state_entry = array("record_id", "name", col("version").cast("string"))
    # collect_list is safe here: the template catalog does not grow with card or payment volume.
    stored_family = flatten(sort_array(collect_list(state_entry))).alias(
        "stored_family"
    )
    initial_states = (
        stored.join(families, "record_id").groupBy("family").agg(stored_family)
    )

    in_use = designs.select(
        col("template_id").alias("record_id"), lit(True).alias("is_in_use")
    ).distinct()
    updated_at_entry = create_map(lit("updated_at"), col("changed_at").cast("string"))
    update_payload = map_concat(
        map_filter("written", lambda name, _: name != "updated_at"), updated_at_entry
    )
    changes = accepted_changes.withColumn(
        "written",
        when(is_operation("UPDATE"), update_payload).otherwise(col("written")),
    )
    changes = materialize(
        lookup_join(lookup_join(changes, families, "record_id"), in_use, "record_id")
    )
    validated = materialize(
        fold_by_key(
            changes,
            initial_states,
            Blocks.plan(changes, ["family"], CHANGE_ORDER),
            TEMPLATE_MACHINE,
        )
    )
    timeline = Timeline.of(validated, ["record_id"], CHANGE_ORDER).join(
        build_stored_images(templates, TEMPLATES)
    )
    return with_images(timeline, TEMPLATES)
