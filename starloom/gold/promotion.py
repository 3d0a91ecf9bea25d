"""The promotion dimension (SCD Type 1), with no history or placeholder rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.keys import surrogate_key
from starloom.gold.versioned import staging_rules
from starloom.operators.expectations import RuleMonitor
from starloom.operators.frames import Tables
from starloom.operators.latest import get_latest_records
from starloom.operators.uniqueness import require_unique
from starloom.session import materialize
from starloom.silver.cleaning import RULE_COUNTS
from starloom.silver.tables import SPECIAL_OFFER
from starloom.sources.catalog import LINEAGE
from starloom.sources.merge import merge_snapshot
from starloom.sources.table import Progress, Table

PROMOTION = "dim_promotion"
PROMOTION_KEY = surrogate_key("special_offer_id", namespace=PROMOTION)


def promotion_snapshot(tables: Tables) -> DataFrame:
    """Return the latest record for each offer with a stable surrogate key."""
    return get_latest_records(tables[SPECIAL_OFFER.name], SPECIAL_OFFER.key).selectExpr(
        "special_offer_id",
        f"{PROMOTION_KEY} AS promotion_key",
        "* EXCEPT (special_offer_id, row_guid, extracted_at, record_no)",
    )


def load_promotions(
    tables: Tables, target: Table, progress: Progress | None = None
) -> None:
    """Merge the latest promotion snapshot into ``target`` and record its data quality rule counts."""
    monitor = RuleMonitor(
        promotion_snapshot(tables),
        staging_rules(PROMOTION, "special_offer_id", "promotion_key"),
    )
    merge_snapshot(
        target,
        materialize(monitor.passing) if target.exists() else monitor.passing,
        SPECIAL_OFFER.key,
        ignore=LINEAGE,
        notes=lambda: {**(progress or {}), RULE_COUNTS: monitor.counts()},
        check=lambda df: require_unique(df, SPECIAL_OFFER.key, PROMOTION),
    )
