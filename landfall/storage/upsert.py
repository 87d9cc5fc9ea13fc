"""Version-based upserts into a partitioned table.

A change is applied only if its version is higher than the stored one, with null treated as the
lowest version. Upserts are therefore idempotent and tolerate out-of-order changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    posexplode,
)

from landfall.operators.changes import filter_by_incoming_keys
from landfall.storage.scratch import materialize, temporary_steps
from landfall.storage.table import StoredTable


def upsert(
    table: StoredTable, changes_df: DataFrame, key_col: str, version_col: str
) -> None:
    """Upsert ``changes_df`` (one row per non-null key), replacing all older rows for each key.

    Partitions containing replaced rows are rewritten, those with only inserts are appended to,
    and all others are left untouched.
    """
    if not table.exists():
        table.write(changes_df)
        return
    table.recover()
    existing_df = table.read()
    with temporary_steps(table.spark):
        newer_df = materialize(
            _filter_newer_changes(
                materialize(changes_df), existing_df, table, key_col, version_col
            )
        )
        rewrite_partitions, insert_partitions = _get_affected_partitions(
            newer_df, table
        )
        needs_rewrite = table.in_partitions(rewrite_partitions)
        replaced_keys_df = newer_df.dropna(subset="_leaves").select(key_col)
        unchanged_df = existing_df.filter(needs_rewrite).join(
            replaced_keys_df, key_col, "left_anti"
        )
        upserts_df = newer_df.select(*table.schema.names)
        table.rewrite_partitions(
            unchanged_df.unionByName(upserts_df.filter(needs_rewrite)),
            rewrite_partitions,
        )
        if insert_partitions - rewrite_partitions:
            table.write(upserts_df.filter(~needs_rewrite), "append")


def _filter_newer_changes(
    changes_df: DataFrame,
    existing_df: DataFrame,
    table: StoredTable,
    key_col: str,
    version_col: str,
) -> DataFrame:
    """Return the changes to apply, with each key's current partitions in ``_leaves``.

    Only the table's key and version columns are read, limited to the ranges of the changed keys.
    """
    current_versions_df = (
        filter_by_incoming_keys(existing_df, changes_df, key_col)
        .groupBy(key_col)
        .agg(
            F.max(version_col).alias("_version"),
            collect_set(table.partition_key()).alias("_leaves"),
        )
    )
    is_newer = isnull("_version") | (col(version_col) > col("_version"))
    return changes_df.join(current_versions_df, key_col, "left").filter(is_newer)


def _get_affected_partitions(
    newer_df: DataFrame, table: StoredTable
) -> tuple[set[str], set[str]]:
    """Return the partitions with rows to remove and the partitions with rows to insert."""
    target_and_current_partitions = array_prepend(
        coalesce("_leaves", array()), table.partition_key()
    )
    partitions = (
        newer_df.select(
            posexplode(target_and_current_partitions).alias("index", "name")
        )
        .groupBy("name")
        .agg(expr("bool_or(index = 0) AS gains"), expr("bool_or(index > 0) AS loses"))
        .collect()
    )
    return {p.name for p in partitions if p.loses}, {
        p.name for p in partitions if p.gains
    }
