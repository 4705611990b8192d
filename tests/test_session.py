"""The checkpoint folder fallback in a session that names none."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from fieldwork.session import checkpoint_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
root = checkpoint_root(spark)
assert checkpoint_root(spark) == root
assert spark.range(5).checkpoint(eager=True).count() == 5
print("ROOT", root)
"""


def test_private_checkpoint_folder_when_unset():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="no-conf-"))
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo)], env=env, capture_output=True,
                         text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ROOT " in out.stdout
