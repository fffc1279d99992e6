"""Streaming profiles resume from their checkpoint and end equal to the batch job."""

from __future__ import annotations

import os
import shutil
import tempfile

from quillmark.operators.profiles import author_style_profile
from quillmark.streaming.profiles import run_profile_stream


def test_stream_restart_equals_batch(spark, sf0001):
    comments = spark.read.parquet(os.path.join(sf0001, "comments.parquet"))
    run = tempfile.mkdtemp(prefix="quillmark-stream-")
    staged = os.path.join(run, "staged")
    comments.repartitionByRange(4, "indexed_at").write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    for f in parts[:2]:
        shutil.copy(os.path.join(staged, f), landing)
    run_profile_stream(spark, landing, comments.schema, out, ckpt)
    for f in parts[2:]:
        shutil.copy(os.path.join(staged, f), landing)
    # The same file again under another name: its comments are already counted.
    shutil.copy(os.path.join(staged, parts[0]), os.path.join(landing, "again-" + parts[0]))
    run_profile_stream(spark, landing, comments.schema, out, ckpt)
    got = {r["author"]: r.asDict() for r in spark.read.parquet(out).collect()}
    exp = {r["author"]: r.asDict() for r in author_style_profile(comments).collect()}
    assert got == exp
