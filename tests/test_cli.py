"""The command-line runner writes a job's result where it is told."""

import os
import subprocess
import sys
from pathlib import Path

import pandas as pd

ROOT = Path(__file__).resolve().parents[1]


def test_cli_writes_job_result(tmp_path, sf001):
    out = tmp_path / "out"
    cmd = [sys.executable, "-m", "kneelab", "operating_curve", sf001, str(out), "--master", "local[2]",
           "--conf", f"spark.checkpoint.dir={tmp_path / 'ck'}", "--conf", "spark.ui.showConsoleProgress=false"]
    subprocess.run(cmd, cwd=ROOT, check=True, timeout=600, capture_output=True, env={**os.environ})
    got = pd.read_parquet(out)
    assert {"service_id", "batch_size", "avg_latency_ms", "breach_pct"} <= set(got.columns)
    assert len(got) == len(got[["service_id", "batch_size"]].drop_duplicates()) > 0
