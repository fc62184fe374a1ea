"""The command line parses its jobs and options."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def run(*args):
    return subprocess.run([sys.executable, "-m", "betapanel", *args], cwd=ROOT, capture_output=True,
                          text=True, timeout=120)


def test_help_lists_the_jobs():
    out = run("--help")
    assert out.returncode == 0
    for job in ("ingest", "refresh", "quarantine", "stream"):
        assert job in out.stdout


def test_unknown_job_is_rejected():
    out = run("rebuild", "--data", "x", "--warehouse", "y")
    assert out.returncode == 2 and "invalid choice" in out.stderr
