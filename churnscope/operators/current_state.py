"""Latest record per customer, from rows that may repeat, re-extract or arrive late.

The newest record of a customer is the one with the latest ``extracted_at``
(capture time), then the latest ``loaded_at``, then the largest
``batch_id``; remaining ties (identical copies, usually) are broken by the
other state values so the choice is deterministic. Picking it is a ``max`` over
a struct led by those keys: an associative, commutative and idempotent
merge. Hence

* batches can be applied in any order, one at a time or all at once, and
  applying one twice changes nothing;
* a late row (captured weeks before it landed) replaces the stored record
  only when it is newer;
* rows can be reduced before they are brought together, so a customer id that
  repeats in a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.sources.partitions import GATHERED_BY, gather_customers
from churnscope.sources.subscribers import CLEAN_COLUMNS

# Recency keys, most significant first.
RECENCY_KEYS = ["extracted_at", "loaded_at", "batch_id"]

# Columns of the published current-state view.
STATE_COLUMNS = [
    "customer_id",
    "tenure",
    "contract",
    "internet_service",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
    "senior_citizen",
    "batch_id",
    "extracted_at",
    "loaded_at",
]


# Columns of the stored table: the view's first, so that both break ties alike.
STORED_COLUMNS = [*STATE_COLUMNS, *[c for c in CLEAN_COLUMNS if c not in STATE_COLUMNS]]


def latest_per_customer(
    rows: DataFrame, columns: Sequence[str] = STATE_COLUMNS, gathered_by: Sequence[str] = ()
) -> DataFrame:
    """One row per non-null customer_id: ``columns`` of its newest record.

    ``gathered_by`` names columns that follow from the customer_id and by which the
    rows are dealt to tasks already; they are kept, and the rows stay where they are.

    Only these columns are read and carried, so the scan is pruned to
    them and the aggregated struct stays narrow.
    """
    others = [c for c in columns if c not in ("customer_id", *RECENCY_KEYS)]
    record = F.struct(*[F.col(c) for c in RECENCY_KEYS + others])
    latest = (
        rows.filter(F.col("customer_id").isNotNull())
        .groupBy(*gathered_by, "customer_id")
        .agg(F.max(record).alias("record"))
        .select(*gathered_by, "customer_id", "record.*")
    )
    return latest.select(*columns, *gathered_by)


def gathered_latest(
    rows: DataFrame, columns: Sequence[str] = STATE_COLUMNS, crowded: Sequence[int] | None = None
) -> DataFrame:
    """:func:`latest_per_customer` for very many rows, with each customer's ``bucket``.

    Rows move once and no task sorts them before. ``crowded`` is that of :func:`gather_customers`.
    """
    gathered = gather_customers(rows.select(*columns), lambda some: latest_per_customer(some, columns), crowded)
    return latest_per_customer(gathered, columns, GATHERED_BY).select(*columns, "bucket")


def merge_latest(
    current: DataFrame | None, incoming: DataFrame, crowded: Sequence[int] | None = None
) -> DataFrame:
    """The stored current-state rows after applying ``incoming`` rows, with each customer's ``bucket``.

    ``crowded`` is that of :func:`gather_customers`; the ``incoming`` rows tell it, as each
    customer has one stored row at most.
    """
    rows = incoming.select(*STORED_COLUMNS)
    if current is not None:
        rows = current.select(*STORED_COLUMNS).unionByName(rows)
    return gathered_latest(rows, STORED_COLUMNS, crowded)
