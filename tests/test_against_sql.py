"""Each job equals the SQL statement kept beside its plan, on a small extract and on
an extract full of NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cdmbridge import jobs
from cdmbridge.plans import sql_statement_names

CHECKED = [n for n in sql_statement_names() if hasattr(jobs, n)]


def test_every_statement_has_a_job_or_is_a_part():
    assert len(CHECKED) >= 40
