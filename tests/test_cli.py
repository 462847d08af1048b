"""The command line runs a job and signals failing error-severity checks by its exit code."""

import os
import subprocess
import sys

from conftest import sf_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(tmp_path, *args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "bookflow.cli", *args, "--store", str(tmp_path)],
                          capture_output=True, text=True, env=env, timeout=900, cwd=str(tmp_path))


def test_cli_prints_a_report(tmp_path):
    done = _run(tmp_path, "top_rated_books", sf_dir("sf0.001"), "--show", "3")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "avg_rating" in done.stdout


def test_cli_fails_the_build_on_error_checks(tmp_path):
    done = _run(tmp_path, "model_build", sf_dir("sf0.001"))
    # NULL staged ratings fail an error-severity check in these tables.
    assert done.returncode == 2, done.stderr[-2000:]
    assert "error-severity checks failed" in done.stderr
