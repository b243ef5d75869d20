"""Published documents: JSON with null fields kept, arrays parallel to valid_times, write refused
when they are not, archive documents written once per run and curves while the run is open."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from solstice.plans import live


def read_docs(spark, path):
    return [json.loads(r["value"]) for r in spark.read.text(path).collect()]


def test_forecast_document_is_written_with_nulls_and_parallel_arrays(spark, odd, scratch):
    live.forecast_document(spark, odd, path=f"{scratch}/doc")
    docs = read_docs(spark, f"{scratch}/doc")
    assert docs
    for d in docs:
        n = len(d["valid_times"])
        assert n > 0 and all(len(d[a]) == n for a in live.DOCUMENT_ARRAYS)
        assert {"accuracy_n", "accuracy_mae", "accuracy_coverage"} <= set(d)  # present even when null
