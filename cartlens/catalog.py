"""Index of every named query: its job over a folder of tables."""

from __future__ import annotations

from cartlens import jobs

JOBS = {
    name: getattr(jobs, name)
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "cartlens.jobs"
    and name not in ("over_tables",)
}
