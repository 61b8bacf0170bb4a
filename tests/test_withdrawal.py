"""Faulty batches leave the stored tables as if they had never landed."""

from __future__ import annotations

from churnscope.operators import history
from churnscope.plans import history_jobs, state_jobs
from churnscope.sources.subscribers import clean, load_clean_subscribers
from churnscope.sources.tables import new_run_dir
from rows import extract_rows
from test_history import batches, rows_of


def test_withdrawn_batches_leave_no_trace_and_can_be_loaded_again(spark):
    given = batches(spark)
    given[3].append({**given[3][0], "customerID": "only in batch 3"})
    given[5].append({**given[5][0], "customerID": "only in batches 3 and 5"})
    given[3].append({**given[3][1], "customerID": "only in batches 3 and 5"})

    def raw(*ids: int):
        return extract_rows(spark, *[r for b in ids for r in given[b]])

    def expected(*ids: int) -> tuple:
        rows = raw(*ids)
        return rows_of(load_clean_subscribers(rows)), rows_of(history.versions(history.customer_records(clean(rows))))

    root = new_run_dir(spark, "withdrawal-test")
    clean_root, history_root = f"{root}/clean", f"{root}/history"

    def load(*ids: int) -> None:
        state_jobs.load_new_batches(spark, raw(*ids), clean_root)
        history_jobs.merge_history(spark, clean(raw(*ids)), history_root)

    def withdraw(*ids: int) -> None:
        numbers = spark.createDataFrame([(i,) for i in ids], "batch_id long")
        history_jobs.withdraw_batches(spark, numbers, clean_root, history_root)

    def stored() -> tuple:
        return rows_of(state_jobs.read_loaded_rows(spark, clean_root)), rows_of(history_jobs.read_history(spark, history_root))

    withdraw(1)  # nothing is loaded yet
    load(*given)
    assert stored() == expected(*given)
    withdraw(3, 99, 3)
    assert stored() == expected(1, 2, 4, 5, 6)
    withdraw(5)
    withdraw(5, 3)
    assert stored() == expected(1, 2, 4, 6)
    load(3, 5)
    assert stored() == expected(*given)
    withdraw(*given)
    assert stored() == ([], [])
