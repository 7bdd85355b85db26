"""Reference SQL kept beside the operators: plain SQL over the stored tables
that states what a job returns, used to check the Spark jobs."""

from __future__ import annotations

import glob
import os

_ROOT = os.path.dirname(__file__)


def sql_files() -> dict[str, str]:
    """Map of job name to the path of its reference SQL file."""
    out = {}
    for path in sorted(glob.glob(os.path.join(_ROOT, "*", "sql", "*.sql"))):
        out[os.path.splitext(os.path.basename(path))[0]] = path
    return out


def load(name: str) -> str:
    """Text of the reference SQL for job ``name``."""
    with open(sql_files()[name], encoding="utf-8") as fh:
        return fh.read()
