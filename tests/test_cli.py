"""The command line, run as its own process from outside the source tree."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from tests.conftest import ROOT, data_dir


def test_refresh_from_the_command_line():
    tables = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="talentlake-cli-")
    lake_root = os.path.join(work, "lake")
    env = dict(os.environ, PYTHONPATH=ROOT)
    day = pq.read_table(os.path.join(tables, "raw_pages.parquet"), columns=["dt"]).column(0)[0]
    done = subprocess.run(
        [sys.executable, "-m", "talentlake", "refresh",
         "--pages", os.path.join(tables, "raw_pages.parquet"),
         "--boards", os.path.join(tables, "job_boards.parquet"),
         "--lake", lake_root, "--day", str(day.as_py())],
        cwd=work, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    job = pq.read_table(os.path.join(lake_root, "gold", "job"))
    assert job.num_rows > 0
    for layer in ("bronze/raw_pages", "silver/parsed", "silver/normalized"):
        assert os.path.isdir(os.path.join(lake_root, layer))
