"""Reference SQL kept beside the query code, used to test the Spark jobs.

Each ``<name>.sql`` file next to an operator or plan module states, in
DuckDB SQL over the five input tables registered as views under their own
names, what the job ``<name>`` returns.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "plans", "streaming"]


# Streaming jobs whose final result equals a batch job's result.
_SAME_AS = {
    "stream_filter_active_logs": "filter_active_logs",
    "stream_rejected_log_rows": "rejected_log_rows",
    "stream_top_ctr": "top_ctr",
    "stream_top_products": "top_products",
    "stream_refresh_models": "refresh_models",
}


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_HERE / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    for stream, batch in _SAME_AS.items():
        out[stream] = out[batch]
    return out
