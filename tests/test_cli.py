"""The command-line runner prints a job's rows."""

import os
import subprocess
import sys

from support import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runner_prints_a_job(tmp_path):
    path = data_dir("sf0.001")
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "tillbook", "kpi_catalog", path, "--show", "1",
                           "--master", "local[2]"], cwd=tmp_path, env=env, capture_output=True,
                          text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "user_count" in done.stdout and "out_of_stock" in done.stdout
