"""Shared fixtures for the text operator tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import configured


@pytest.fixture(scope="session")
def corpus(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path of the generated 1,000-document corpus, extended with edge-case and duplicate documents and pages."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, "Shared Page " * 20, "shared page " * 20] * 2
    extra_rows = {
        "documents": [
            {"doc_id": 5_000 + i, "text": text} for i, text in enumerate(texts)
        ],
        "pages": [{"page_id": 5_000 + i, "html": text} for i, text in enumerate(texts)],
        "labels": [
            {"doc_id": 5_000},
            {"doc_id": 5_001, "quality": 1, "toxic": 1},
            {"doc_id": -1, "quality": 0},
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with three-row Arrow batches, so task state must persist across many batches."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        yield spark
