"""Reference SQL for the final tables of the streaming jobs.

Once a stream has read the whole table its result equals a batch query; where that is a
batch job's result the batch SQL is reused, otherwise the SQL lives in ``sql/``.
"""

from __future__ import annotations

from importlib import resources

from score_audit.plans.reference_sql import reference_sql as batch_reference_sql

# Streaming job -> batch job whose result its final table equals.
SAME_AS_BATCH = {
    "incremental_classify_append": "classify_outcomes",
    "stream_outcome_counts": "outcome_counts",
    "stream_threshold_sweep": "threshold_sweep",
    "stream_pr_curve": "pr_curve",
    "stream_dedupe_payments": "payments_dedupe",
    "stream_error_histories": "error_histories",
}


def reference_sql() -> dict[str, str]:
    """Streaming job name -> SQL text."""
    batch = batch_reference_sql()
    folder = resources.files("score_audit.streaming") / "sql"
    own = {f.name[: -len(".sql")]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
    return {**{name: batch[same] for name, same in SAME_AS_BATCH.items()}, **own}
