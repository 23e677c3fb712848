"""Tests for the corpus query CLI."""

import hashlib

from skyledger.llm.__main__ import parse, run
from tests.helpers import row_multiset
from tests.llm.corpora import documents


def test_query_writes_full_result(spark, tmp_path):
    documents(spark, ["é" * 60 + "!", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    run(
        parse(["repeated_passages", str(tmp_path), "--output", f"{tmp_path}/result"]),
        spark,
    )
    assert set(row_multiset(spark.read.parquet(f"{tmp_path}/result"))) == {
        (0, 121, 118, 1, hashlib.sha256("é!".encode()).hexdigest()),
        (1, 0, 0, 0, hashlib.sha256().hexdigest()),
    }
