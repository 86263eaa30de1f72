"""Merging a change feed of inserts, updates and deletes into a table keyed by id.

Messages of one id apply in order of (sent_at, update_id). Rather than
replaying them one by one in a per-id window (one task per id, however many
messages it has), the final state is read off a few order-aware aggregates:

* ``D``, the last delete. Nothing before it survives.
* ``I``, the first insert after ``D``. If there is a delete, or the id was
  never in the base table, the record exists only from ``I`` on, and only
  messages from ``I`` on fill its fields; a field none of them sets is NULL.
* Otherwise the record starts from its base row and every message applies.
* For each field, the last message that gives a value; it counts only if
  it is not before the point where the record (re)starts.

All of these are ``max``/``min``/``max_by`` aggregates, which Spark combines
partially on every mapper. Only the inserts are joined with each id's last
delete; the other joins are between one-row-per-id tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order() -> Column:
    """Message order: sent_at, then update_id."""
    return F.struct(F.col("sent_at"), F.col("update_id"))


def latest_version(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per id with the given columns: among its rows, the latest end_time, then the higher severity.

    Remaining ties go to the greatest value of the other columns, in the order
    given; NULLs are lowest. All values come from the same row, and no other
    column is read.
    """
    ranked = ["end_time", "severity", *(c for c in columns if c not in ("id", "end_time", "severity"))]
    kept = typed.groupBy("id").agg(F.max(F.struct(*ranked)).alias("_row"))
    return kept.select("id", *(F.col(f"_row.{c}").alias(c) for c in columns if c != "id"))


def _last_given(field: str) -> list[Column]:
    given = F.col(f"{field}_given")
    return [
        F.max_by(F.col(field), F.when(given, _order())).alias(f"_v_{field}"),
        F.max(F.when(given, _order())).alias(f"_o_{field}"),
    ]


def apply_changes(
    base: DataFrame,
    messages: DataFrame,
    value_fields: Sequence[str],
    fixed_fields: Sequence[str],
) -> DataFrame:
    """Current state of every id after applying unique, typed messages to a one-row-per-id base table.

    ``messages`` has update_id, id, op, sent_at and, per value field, the
    converted value and ``<field>_given``. ``fixed_fields`` are base columns
    messages never set. Returns id, the fixed and value fields and
    ``last_update_id`` (the last applied message, NULL if none applied).
    """
    per_id = messages.groupBy("id").agg(
        F.max(F.when(F.col("op") == "delete", _order())).alias("_d"),
        F.max(_order()).alias("_last"),
        *(c for f in value_fields for c in _last_given(f)),
    )
    inserts = messages.where(F.col("op") == "insert").select("id", _order().alias("_at"))
    starts = (
        inserts.join(per_id.select("id", "_d"), "id")
        .where(F.col("_d").isNull() | (F.col("_at") > F.col("_d")))
        .groupBy("id")
        .agg(F.min("_at").alias("_i"))
    )
    per_id = per_id.join(starts, "id", "left")

    b = base.select("id", *(F.col(c).alias(f"_b_{c}") for c in (*fixed_fields, *value_fields)), F.lit(True).alias("_in_base"))
    merged = b.join(per_id, "id", "full_outer")

    from_base = F.col("_d").isNull() & F.col("_in_base").isNotNull()
    created = F.col("_i").isNotNull() & ~from_base
    exists = from_base | created

    def value(field: str) -> Column:
        given_at = F.col(f"_o_{field}")
        from_messages = F.col(f"_v_{field}")
        return (
            F.when(from_base, F.when(given_at.isNotNull(), from_messages).otherwise(F.col(f"_b_{field}")))
            .when(created & (given_at >= F.col("_i")), from_messages)
        ).alias(field)

    return merged.where(exists).select(
        "id",
        *(F.when(from_base, F.col(f"_b_{c}")).alias(c) for c in fixed_fields),
        *(value(f) for f in value_fields),
        F.col("_last.update_id").alias("last_update_id"),
    )
