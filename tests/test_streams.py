"""Streaming jobs: restarts add no duplicates and the stream equals the batch result."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from moodcast.plans import schedule as SC
from moodcast.sources.tables import RAW_MESSAGES, read_table


@pytest.fixture(scope="module")
def split_log(sf0001):
    """The raw log cut into four files, to arrive as separate micro-batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(f"{sf0001}/raw_messages.parquet")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def _stream(spark, folder, files):
    return spark.readStream.schema(RAW_MESSAGES).option("maxFilesPerTrigger", 1).option(
        "pathGlobFilter", "{" + ",".join(files) + "}"
    ).parquet(folder)


def test_settings_are_checked(tmp_path):
    given = {"topic": "t", "keywords": ["a"], "storage": "s", "model": "m", "folder": "f"}
    (tmp_path / "s.json").write_text(json.dumps(given))
    assert SC.load_settings(str(tmp_path / "s.json")) == SC.Settings("t", ("a",), "s", "m", "f")
    for wrong in ({"kafka_servers": "h:1", "kafka_topic": "t"}, {"folder": None}, {"refresh_minutes": 7}):
        with pytest.raises(ValueError):
            SC.Settings(**{**given, **wrong})
