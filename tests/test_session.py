"""Checkpoint folder resolution when the session names none."""

from __future__ import annotations

import os
import subprocess
import sys

SNIPPET = """
from tidewater.session import build_session, checkpoint_root
spark = build_session("local[1]")
first = checkpoint_root(spark)
second = checkpoint_root(spark)
print("ROOTS", first, second, spark.sparkContext.getCheckpointDir())
spark.stop()
"""


def test_local_session_without_setting_gets_one_private_folder(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir),
               PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    out = subprocess.run([sys.executable, "-c", SNIPPET], env=env, capture_output=True, text=True,
                         timeout=300)
    line = [x for x in out.stdout.splitlines() if x.startswith("ROOTS")]
    assert line, out.stderr[-2000:]
    _, first, second, context_dir = line[0].split()
    assert first == second
    assert context_dir.startswith(("file:" + first, first))
