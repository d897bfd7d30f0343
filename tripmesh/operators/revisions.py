"""Deduplicate revisions and upsert them into legs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tripmesh.functions.numbers import nan_as_null
from tripmesh.functions.sql import extend, summarize
from tripmesh.operators import od
from tripmesh.operators.lookup import salted_join
from tripmesh.session import estimate_num_partitions

IS_CURRENT = "NOT withdrawn AND flow IS NOT NULL"
MAX_BROADCAST_REVISIONS = 100_000


def combine_first(
    preferred: DataFrame, fallback: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on `keys`, taking each value from `preferred` unless it is null or NaN.

    Both inputs are read several times, so they should be stored or materialized.
    """
    shared_columns = [
        name
        for name in fallback.columns
        if name in preferred.columns and name not in keys
    ]
    renamed = extend(
        preferred.withColumnsRenamed(
            {name: f"_preferred_{name}" for name in shared_columns}
        ),
        _matched="true",
    )
    # Build the full outer join from a left join and an anti join, since only one-sided joins can split a hot key.
    if (preferred_count := preferred.count()) <= MAX_BROADCAST_REVISIONS:
        joined = fallback.join(broadcast(renamed), list(keys), "left")
    else:
        num_partitions = estimate_num_partitions(
            fallback.sparkSession, preferred_count + fallback.count()
        )
        joined = salted_join(fallback, renamed, keys, "left", partitions=num_partitions)
    # Anti join against the matched keys only, whose count is bounded by the size of the preferred table.
    matched_keys = (
        joined.filter("_matched").select(*keys).distinct().hint("shuffle_hash")
    )
    aligned = joined.unionByName(
        renamed.join(matched_keys, list(keys), "left_anti"), allowMissingColumns=True
    )
    float_columns = {
        name for name, dtype in aligned.dtypes if dtype in ("float", "double")
    }

    def null_if_nan(name: str) -> str:
        return nan_as_null(name) if name in float_columns else name

    merged = extend(
        aligned,
        **{
            name: f"coalesce({null_if_nan('_preferred_' + name)}, {null_if_nan(name)})"
            for name in shared_columns
        },
    )
    return merged.select(*dict.fromkeys([*fallback.columns, *preferred.columns]))


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per `leg_id` by `revised_at`, breaking ties by the highest `revision_id`."""
    value_columns = ", ".join(name for name in revisions.columns if name != "leg_id")
    latest_sql = f"max_by(struct({value_columns}), struct(revised_at, revision_id))"
    return summarize(od.nan_to_null(revisions), ["leg_id"], newest=latest_sql).select(
        "leg_id", "newest.*"
    )


def apply_revisions(legs: DataFrame, newest: DataFrame) -> DataFrame:
    """Upsert the latest revisions into legs, updating existing legs field by field and inserting new ones.

    Withdrawn legs are soft-deleted with a flag; filter on `IS_CURRENT` to get the active rows.
    """
    return extend(
        combine_first(newest, legs, ["leg_id"]), withdrawn="coalesce(withdrawn, false)"
    )
