import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="fieldwork-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fieldwork-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    def connect(folder: str):
        con = duckdb.connect()
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
        return con

    return connect


def rows_of(pdf, digits: int = 9):
    """Order-independent, type-normalised rows of a pandas frame."""
    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            if hasattr(v, "tolist"):
                v = v.tolist()
            if isinstance(v, float):
                v = None if v != v else round(v, digits)
            elif hasattr(v, "isoformat"):
                v = v.isoformat()
            elif isinstance(v, list):
                v = tuple(v)
            elif v is not None and not isinstance(v, (str, int, bool, tuple)):
                v = None if str(v) in ("NaT", "<NA>", "nan") else v
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=repr)
