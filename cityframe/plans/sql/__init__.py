"""DuckDB reference SQL for the analyses, one file per result, named after it.

Each statement runs over views named after the tables and states what the
matching analysis returns, as an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


# Results defined to equal another result once all input is processed: the
# streaming and incremental versions of the batch analyses.
SAME_AS = {
    "streaming_word_count": "word_count",
    "streaming_complaint_concentration": "complaint_concentration",
    "streaming_segment_counts": "segment_violation_trend",
    "streaming_top_destinations": "top_destinations",
    "segment_trend_merge": "segment_violation_trend",
}


def reference_sql() -> dict[str, str]:
    """Every reference statement, keyed by result name."""
    folder = resources.files(__package__)
    sql = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
    sql.update({name: sql[same] for name, same in SAME_AS.items()})
    return sql
