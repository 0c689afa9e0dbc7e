"""Spark jobs for visit-driven survey outreach.

Practices export patient visits as CSV files. These jobs read the files and
their storage notices, validate and normalise the rows, load patients,
locations and visits, decide who may be surveyed on which channel, keep a
replay-safe ledger of every decision, fold back delivery, opt-out and answer
feeds, and report on all of it. Every job is a DataFrame transformation, so
Catalyst plans it and the cluster runs it; only the sinks write.
"""

from outreach.session import build_session, work_dir
from outreach.sources.tables import Tables

__all__ = ["build_session", "work_dir", "Tables"]
