"""Long runs of the escape character, and empty tables, in chat formatting."""

from __future__ import annotations

import hashlib
import time

from panelcraft.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string"


def test_long_runs_of_backslashes_are_read_back_in_time(spark):
    # Made-up turns: a million backslashes alone, before a mark, and after one.
    many = "\\" * 1_000_000
    turns = [("user", many), ("assistant", many + "</turn>"), ("user", "</turn>" + many + "### user: x")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], SCHEMA)
    begin = time.monotonic()
    found = chat.read_back(chat.format_conversations(rows)).collect()
    assert time.monotonic() - begin < 60
    said = "".join(f"{r}\n{t}\n" for r, t in turns)
    assert [(r["n_turns"], r["turns_sha256"]) for r in found] == [(3, hashlib.sha256(said.encode()).hexdigest())]
    assert chat.read_back(chat.format_conversations(rows.where("false"))).collect() == []
