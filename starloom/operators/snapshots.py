"""Build an entity's current or historical state from the latest records of several append-only tables.

``current_state`` returns one row per entity. ``states_over_time`` returns that row as of each
extract, as validity intervals. It makes a single pass regardless of the number of extracts, and
its output grows with the number of changes, not with entities times extracts.

Each table is first aggregated to one row per key and extract. Windows run only after that, so no
window partition has more rows than there are extracts, regardless of skew. Hot keys go through a
partial aggregation with its own shuffle; all other keys need only the window shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.sql import literal, quoted
from starloom.operators.frames import Tables, union_by_name
from starloom.operators.joins import join_lookup
from starloom.operators.latest import RECENCY_ORDER, sortable_row_sql
from starloom.operators.placement import SALT_COLUMN, HotKeys, find_hot_keys


@dataclass(frozen=True)
class EntityPart:
    """One source table's contribution to an entity.

    The first part is the entity's base table. Parts directly after it with the same ``key`` are full
    outer joined; a key found only in those is also an entity, with all-null values until its base row arrives.
    The remaining parts are lookups, joined on the earlier column whose name matches their ``key``.

    ``columns`` come from a key's latest row, but a higher value in ``prefer`` takes precedence over
    recency. ``changed_at`` names an extra output column: the max ``modified_at`` across the key's rows.
    ``derived`` provides SQL expressions for any of these columns that the table itself lacks.
    """

    table: str
    key: str
    columns: Sequence[str] = ()
    changed_at: str | None = None
    prefer: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)


def prune_parts(
    parts: Sequence[EntityPart], columns: Collection[str]
) -> list[EntityPart]:
    """Prune ``parts`` to the tables and columns needed to produce ``columns`` for the same entities."""
    required_columns, pruned_parts = set(columns), []
    for part in reversed(parts):
        used_columns = [name for name in part.columns if name in required_columns]
        if used_columns or part.key == parts[0].key:
            pruned_parts.append(
                replace(
                    part,
                    columns=used_columns,
                    changed_at=part.changed_at if part is parts[0] else None,
                )
            )
            required_columns.add(part.key)
    return pruned_parts[::-1]


def current_state(tables: Tables, parts: Sequence[EntityPart]) -> DataFrame:
    """Return one row per entity with the columns of all parts; unmatched parts yield nulls."""

    def join_parts(group: Sequence[EntityPart]) -> DataFrame:
        part_dfs = (_reduce_by_key(_read_part(tables, part), part) for part in group)
        return reduce(
            lambda left, right: left.join(right, group[0].key, "full"), part_dfs
        )

    base_group, *lookup_groups = _group_parts_by_key(parts)
    entities = (
        join_parts(base_group)
        .selectExpr(base_group[0].key, f"{_base_state_struct_sql(base_group)} AS state")
        .selectExpr(base_group[0].key, "state.*")
    )
    for group in lookup_groups:
        entities = join_lookup(
            entities,
            join_parts(group).selectExpr(group[0].key, *_value_columns(group)),
            [group[0].key],
        )
    return entities


def states_over_time(
    tables: Tables, parts: Sequence[EntityPart], since: datetime | None = None
) -> DataFrame:
    """Return ``current_state`` as of each extract from ``since`` onward, with ``start_at`` and ``end_at``.

    An entity's intervals are contiguous and the last is open-ended. Adjacent intervals may have equal values.
    """
    start_at_sql = (
        f"greatest(extracted_at, {literal(since)})" if since else "extracted_at"
    )
    base_group, *lookup_groups = _group_parts_by_key(parts)

    def build_group_timeline(
        group: Sequence[EntityPart],
    ) -> tuple[DataFrame, HotKeys | None]:
        key = group[0].key
        updates = union_by_name(
            _read_part_updates(tables, part, start_at_sql) for part in group
        )
        referencing_part = next(
            (part for part in base_group if key in part.columns), None
        )
        if not referencing_part:
            return (
                _build_timeline(
                    updates,
                    [key],
                    group,
                    (
                        _base_state_struct_sql(base_group)
                        if group is base_group
                        else _state_struct_sql(group)
                    ),
                ),
                None,
            )
        hot_keys = find_hot_keys(_read_part(tables, referencing_part), key)
        return (
            _build_timeline(
                hot_keys.repeated(updates),
                hot_keys.keys,
                group,
                _state_struct_sql(group),
            ),
            hot_keys,
        )

    (entities, _), *timelines = run_concurrently(
        tables[base_group[0].table].sparkSession,
        build_group_timeline,
        [base_group, *lookup_groups],
    )
    entities = entities.selectExpr(base_group[0].key, "state.*", "start_at", "end_at")
    for group, (states, hot_keys) in zip(lookup_groups, timelines, strict=True):
        if hot_keys:
            entities = _join_timeline(
                hot_keys.salted(entities, base_group[0].key),
                states,
                hot_keys.keys,
                salted=True,
            ).drop(SALT_COLUMN)
        else:
            entities = _join_timeline(entities, states, [group[0].key])
    return entities


def _group_parts_by_key(parts: Sequence[EntityPart]) -> list[list[EntityPart]]:
    return [list(group) for _, group in groupby(parts, key=lambda part: part.key)]


def _aggregates(part: EntityPart) -> dict[str, str]:
    """Return the SQL expressions, by alias, that are aggregated per key and carried forward in time with ``max``."""
    latest_exprs = (
        {
            f"newest_{part.table}": sortable_row_sql(
                part.columns, [*part.prefer, *RECENCY_ORDER]
            )
        }
        if part.columns
        else {}
    )
    return latest_exprs | ({part.changed_at: "modified_at"} if part.changed_at else {})


def _read_part(
    tables: Tables, part: EntityPart, start_at_sql: str | None = None
) -> DataFrame:
    column_exprs = {**part.derived, "start_at": start_at_sql}
    columns = (
        part.key,
        *(["start_at"] if start_at_sql else []),
        *part.columns,
        *part.prefer,
        *RECENCY_ORDER,
    )
    return tables[part.table].selectExpr(
        *(
            f"{column_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in columns
        )
    )


def _read_part_updates(
    tables: Tables, part: EntityPart, start_at_sql: str
) -> DataFrame:
    """Read a part's rows with ``start_at``, the first snapshot to include each row. Hot keys are pre-aggregated."""
    df = _read_part(tables, part, start_at_sql)
    aggregates = _aggregates(part)
    if not aggregates:
        return _reduce_by_key(df, part)
    hot_keys = find_hot_keys(df, part.key)
    non_skewed_df = df.filter(f"NOT {hot_keys.condition}").selectExpr(
        part.key,
        "start_at",
        *(f"{expr} AS {name}" for name, expr in aggregates.items()),
    )
    return (
        non_skewed_df.unionByName(_reduce_by_key(df.filter(hot_keys.condition), part))
        if hot_keys.pieces
        else non_skewed_df
    )


def _reduce_by_key(df: DataFrame, part: EntityPart) -> DataFrame:
    """Aggregate to one row per key, or per key and ``start_at`` if that column exists and the part has aggregates."""
    group_columns = [name for name in (part.key, "start_at") if name in df.columns]
    if aggregates := _aggregates(part):
        return df.groupBy(*group_columns).agg(
            *(F.expr(f"max({expr}) AS {name}") for name, expr in aggregates.items())
        )
    if "start_at" in group_columns:
        return df.groupBy(part.key).agg(F.expr("min(start_at) AS start_at"))
    return df.select(part.key).distinct()


def _value_columns(group: Sequence[EntityPart]) -> list[str]:
    columns = [
        f"newest_{part.table}.row.{name} AS {name}"
        for part in group
        for name in map(quoted, part.columns)
    ]
    return columns + [part.changed_at for part in group if part.changed_at]


def _state_struct_sql(group: Sequence[EntityPart]) -> str:
    return f"struct({', '.join(_value_columns(group))})"


def _base_state_struct_sql(group: Sequence[EntityPart]) -> str:
    return f"if({group[0].changed_at} IS NULL, NULL, {_state_struct_sql(group)})"


def _build_timeline(
    df: DataFrame, keys: Sequence[str], group: Sequence[EntityPart], state_sql: str
) -> DataFrame:
    """Return one row per key and change, with the ``state`` struct, its validity interval and an ``is_first`` flag."""
    agg_columns = [name for part in group for name in _aggregates(part)]
    updates = (
        df.repartition(*keys)
        .groupBy(*keys, "start_at")
        .agg(*(F.max(name).alias(name) for name in agg_columns))
    )
    window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY start_at)"
    running_max_exprs = (f"max({name}) {window_sql} AS {name}" for name in agg_columns)
    states = updates.selectExpr(*keys, "start_at", *running_max_exprs).selectExpr(
        *keys, "start_at", f"{state_sql} AS state"
    )
    flagged_states = states.selectExpr(
        "*",
        f"row_number() {window_sql} = 1 AS is_first",
        f"state <=> lag(state) {window_sql} AS is_repeat",
    )
    changes = flagged_states.filter("is_first OR NOT is_repeat")
    return changes.selectExpr(
        *keys, "state", "is_first", "start_at", f"lead(start_at) {window_sql} AS end_at"
    )


def _join_timeline(
    entities: DataFrame, timeline: DataFrame, keys: Sequence[str], salted: bool = False
) -> DataFrame:
    """Left-join a timeline, splitting each entity's interval wherever the lookup state changes.

    Each key gets a null-state interval before its first state, so that the intervals cover all time
    and an entity that references a late-arriving row has nulls until that row arrives.
    """
    intervals = timeline.selectExpr(
        "*", "explode(if(is_first, array(true, false), array(true))) AS known"
    ).selectExpr(
        *keys,
        "if(known, state, NULL) AS state",
        "if(known, start_at, NULL) AS span_start",
        "if(known, end_at, start_at) AS span_end",
    )
    overlap_condition = (
        "coalesce(span_start < end_at, true) AND coalesce(start_at < span_end, true)"
    )
    return join_lookup(
        entities, intervals, keys, where=overlap_condition, salted=salted
    ).selectExpr(
        "* EXCEPT (state, start_at, end_at, span_start, span_end)",
        "state.*",
        "greatest(start_at, span_start) AS start_at",
        "least(end_at, span_end) AS end_at",
    )
