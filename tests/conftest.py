"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))

from hand_rows import HAND_ROWS

RECORD_SCHEMA = (
    "entry string, entry_name string, protein_names string, gene_names string, "
    "organism string, sequence string, ec_number string, interpro string"
)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(folder)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="simgraph-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("simgraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path)


def records(spark: SparkSession, rows: list[tuple]):
    """A protein record table from tuples of the eight record fields."""
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.fixture()
def hand_table(spark):
    rows = [(entry, name, "protein " + entry, "gene" + entry, org, seq, ec, ipr)
            for name, entry, org, seq, ec, ipr in HAND_ROWS]
    return records(spark, rows)
