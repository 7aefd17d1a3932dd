"""Defaults shared by the ready-made jobs and reports."""

from __future__ import annotations

import datetime as _dt

# Run time stamped on documents by the ready-made reports; jobs take their own.
REPORT_AS_OF = _dt.datetime(2027, 1, 1, 0, 0, 0)

# Run time of the weekly jobs: a Sunday.
WEEKLY_AS_OF = _dt.datetime(2027, 1, 3, 0, 0, 0)

# Minimum publication year of the screening chain.
MIN_YEAR = 2021

# Threshold of the scheduled and id-list jobs.
JOB_THRESHOLD = 0.99

# Threshold of the newest-articles report.
REPORT_THRESHOLD = 0.5
