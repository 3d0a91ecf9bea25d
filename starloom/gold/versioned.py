"""Staging and loading of SCD Type 2 dimensions, with placeholders for late-arriving members."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.functions.sql import literal, quoted
from starloom.operators.expectations import RuleMonitor, Rules
from starloom.operators.frames import Tables
from starloom.operators.history import (
    END_PARTITION,
    VALIDITY_COLUMNS,
    IS_CURRENT,
    end_partition_filter,
    snapshot_to_states,
    merge_states,
    collapse_to_versions,
)
from starloom.operators.snapshots import EntityPart, current_state, states_over_time
from starloom.operators.texts import pack_texts, unpack_texts
from starloom.operators.uniqueness import require_unique
from starloom.silver.cleaning import RULE_COUNTS
from starloom.sources.catalog import (
    LINEAGE,
    INGESTION_METADATA_COLUMNS,
    PROCESSING_TIME_EXPR,
)
from starloom.sources.table import Partitions, Progress, Table

# The sentinel modified_at of a placeholder row, and the token that replaces it in the surrogate key.
PLACEHOLDER_MODIFIED_AT = datetime(1900, 1, 1, tzinfo=timezone.utc)
PLACEHOLDER_KEY_PART = "inferred"


def staging_rules(
    dimension: str, business_key_column: str, surrogate_key_column: str
) -> Rules:
    """Build the not-null rules for a snapshot's business key, surrogate key and ``modified_at``."""
    required_columns = {
        "business_key": business_key_column,
        "surrogate_key": surrogate_key_column,
        "modified_at": "modified_at",
    }
    entity = dimension.removeprefix("dim_")
    return {
        f"valid_{entity}_{role}": f"{column} IS NOT NULL"
        for role, column in required_columns.items()
    }


@dataclass(frozen=True, eq=False)
class VersionedDimension:
    """An SCD Type 2 dimension built from the cleaned tables listed in ``parts``.

    An id referenced by a sale before its dimension record arrives gets a placeholder (inferred member),
    so late-arriving dimensions never delay sales. The actual record later starts a new version.
    """

    name: str
    surrogate_key: str
    attributes: Sequence[str]
    parts: Sequence[EntityPart]

    @property
    def business_key(self) -> str:
        """The column that identifies a member across all its versions."""
        return self.parts[0].key

    @property
    def inputs(self) -> list[str]:
        """The cleaned tables that the dimension depends on."""
        return [part.table for part in self.parts]

    @property
    def untracked(self) -> tuple[str, ...]:
        """The columns that are updated in place without creating a new version."""
        return (self.surrogate_key, "is_late_arriving", *LINEAGE)

    @property
    def key_time(self) -> str:
        """The ``short_key`` column holding the timestamp that the surrogate key was derived from."""
        return f"{self.surrogate_key}_time"

    @property
    def short_key(self) -> tuple[str, str]:
        """Two SQL expressions that compactly encode a version's surrogate key; ``with_full_key`` restores it.

        Hashes do not compress in a shuffle, so the key is replaced with the timestamp it was derived
        from. A stored key that cannot be recomputed from its id and timestamp is kept unchanged.
        """
        is_derivable = f"{self.surrogate_key} = {self._key_at('modified_at')}"
        return (
            f"if({is_derivable}, modified_at, NULL) AS {self.key_time}",
            f"if({is_derivable}, NULL, {self.surrogate_key}) AS {self.surrogate_key}",
        )

    def with_full_key(self, df: DataFrame) -> DataFrame:
        """Restore the surrogate key from the business key and the ``short_key`` columns."""
        key_expr = f"if({self.key_time} IS NULL, {self.surrogate_key}, {self._key_at(self.key_time)})"
        return df.withColumn(self.surrogate_key, F.expr(key_expr)).drop(self.key_time)

    def snapshot(self, tables: Tables) -> DataFrame:
        """Return the current state of every member, including placeholders."""
        return self._staged(current_state(tables, self.parts))

    def snapshots(self, tables: Tables, since: datetime | None = None) -> DataFrame:
        """Return member states for all extracts from ``since`` onward as validity intervals."""
        return self._staged(
            states_over_time(tables, self.parts, since), *VALIDITY_COLUMNS
        )

    def history(self, tables: Tables, since: datetime | None = None) -> DataFrame:
        """Return one row per version, equivalent to merging a snapshot after each extract from ``since`` onward."""
        states = self._shortened(self.snapshots(tables, since))
        string_columns = [
            name
            for name, dtype in states.dtypes
            if dtype == "string" and name in self.attributes
        ]
        untracked = [*self.untracked, self.key_time]
        versions = collapse_to_versions(
            pack_texts(states, string_columns, self.name),
            [self.business_key],
            untracked,
        )
        return self.with_full_key(
            unpack_texts(versions, string_columns, self.name).selectExpr(
                *map(quoted, states.columns)
            )
        )

    def merge_snapshot(
        self,
        tables: Tables,
        target: Table,
        snapshot_at: datetime,
        notes: Progress | None = None,
    ) -> None:
        """Merge the current snapshot into the stored history. The merge is idempotent."""
        states = snapshot_to_states(self.snapshot(tables), snapshot_at)
        if target.exists():
            self._merge(states, snapshot_at, target, notes)
        else:
            self._store(states, target, notes)

    def merge_snapshots(
        self,
        tables: Tables,
        target: Table,
        since: datetime | None = None,
        notes: Progress | None = None,
    ) -> None:
        """Merge the snapshot of each extract from ``since`` onward into the stored history in a single pass."""
        if since and target.exists():
            self._merge(self.snapshots(tables, since), since, target, notes)
        else:
            self._store(self.history(tables, since), target, notes)

    def _merge(
        self, states: DataFrame, since: datetime, target: Table, notes: Progress | None
    ) -> None:
        """Merge states into the history, skipping partitions whose versions all ended before ``since``."""
        affected_partitions = target.partitions_where(end_partition_filter(since))
        history = self._shortened(target.read(affected_partitions))
        states = self._shortened(states)
        merged = merge_states(
            history,
            states,
            since,
            [self.business_key],
            [*self.untracked, self.key_time],
        )
        self._store(self.with_full_key(merged), target, notes, affected_partitions)

    def _store(
        self,
        versions: DataFrame,
        target: Table,
        notes: Progress | None,
        partitions: Partitions = None,
    ) -> None:
        """Write versions, collecting rule counts over the current ones, which make up the latest snapshot."""
        rules = staging_rules(self.name, self.business_key, self.surrogate_key)
        monitor = RuleMonitor(versions, rules, counted=IS_CURRENT)
        target.replace(
            monitor.passing,
            notes=lambda: {**(notes or {}), RULE_COUNTS: monitor.counts()},
            check=lambda df: require_unique(
                df, [self.business_key], self.name, IS_CURRENT
            ),
            partition_by=END_PARTITION,
            partitions=partitions,
        )

    def _key_at(self, timestamp_column: str) -> str:
        timestamp_expr = f"CAST(nullif({timestamp_column}, {literal(PLACEHOLDER_MODIFIED_AT)}) AS string)"
        key_part = f"coalesce({timestamp_expr}, {literal(PLACEHOLDER_KEY_PART)})"
        return surrogate_key(self.business_key, key_part, namespace=self.name)

    def _shortened(self, df: DataFrame) -> DataFrame:
        timestamp_expr, key_expr = self.short_key
        return df.selectExpr(
            timestamp_expr,
            *(
                key_expr if name == self.surrogate_key else quoted(name)
                for name in df.columns
            ),
        )

    def _staged(self, members: DataFrame, *validity_columns: str) -> DataFrame:
        """Project members to the dimension schema, adding a surrogate key and ``modified_at``.

        Rows with a null business key, such as those from sales without an id, are dropped.
        """
        is_placeholder = f"{self.parts[0].changed_at} IS NULL"
        last_modified = f"greatest({', '.join(part.changed_at for part in self.parts if part.changed_at)}, NULL)"
        key_part = f"coalesce(CAST({last_modified} AS string), {literal(PLACEHOLDER_KEY_PART)})"
        return members.filter(f"{self.business_key} IS NOT NULL").selectExpr(
            self.business_key,
            f"{surrogate_key(self.business_key, key_part, namespace=self.name)} AS {self.surrogate_key}",
            *map(quoted, self.attributes),
            f"{is_placeholder} AS is_late_arriving",
            f"coalesce({last_modified}, {literal(PLACEHOLDER_MODIFIED_AT)}) AS modified_at",
            *validity_columns,
            *INGESTION_METADATA_COLUMNS,
            PROCESSING_TIME_EXPR,
        )
