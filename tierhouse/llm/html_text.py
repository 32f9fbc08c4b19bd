"""Extracts the main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.page_model import PageModel, default_model

_PAGES = 200


def main_texts(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``
    of each row of ``page_id``, ``url``, ``html``; a NULL page is empty."""
    model = model or default_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _PAGES):
                part = batch.slice(at, _PAGES)
                texts = model.main_texts([h or "" for h in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(
        extract, f"page_id {rows.dtypes[0][1]}, url string, text string, n_chars long")
