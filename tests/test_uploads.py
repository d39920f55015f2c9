"""Revisions between consecutive uploads of a screenplay, on hand-built uploads."""

from __future__ import annotations

from datetime import datetime

from dramatis.operators import corpus
from tests.helpers import rows_of

FIRST = "第1场 客厅\n小林：你好。\n阿梅：再见。\n小林看着阿梅。"
# One line edited, one line added.
SECOND = "第1场 客厅\n小林：你好！\n阿梅：再见。\n小林看着阿梅。\n阿梅：走吧。"


def test_revisions(spark):
    files = spark.createDataFrame([
        (10, 1, datetime(2024, 1, 1), FIRST),
        (11, 1, datetime(2024, 2, 1), SECOND),
        (12, 1, datetime(2024, 3, 1), SECOND.replace("\n", "\r\n")),   # same text, CRLF
        (13, 1, datetime(2024, 4, 1), None),                          # lost body: skipped
        (20, 2, datetime(2024, 1, 1), "INT. ROOM\nAnn: Hi."),         # uploaded once
        (30, 3, datetime(2024, 1, 1), "INT. ROOM\nAnn: Hi."),
        (31, 3, datetime(2024, 1, 2), ""),                            # lost in transfer: skipped
    ], "file_id long, script_id long, uploaded_at timestamp, body string")
    assert rows_of(corpus.upload_revisions(files)) == [
        (1, 11, 10, 4, 3, 2, 1),
        (1, 12, 11, 4, 4, 0, 0),
    ]


def test_same_time_uploads_order_by_id(spark):
    files = spark.createDataFrame([
        (2, 1, datetime(2024, 1, 1), "INT. ROOM\nAnn: Hi.\nBob: Yo."),
        (1, 1, datetime(2024, 1, 1), "INT. ROOM\nAnn: Hi."),
    ], "file_id long, script_id long, uploaded_at timestamp, body string")
    assert rows_of(corpus.upload_revisions(files)) == [(1, 2, 1, 2, 1, 1, 0)]


def test_latest_upload_with_content(spark):
    files = spark.createDataFrame([
        (1, 1, datetime(2024, 1, 1), "INT. ROOM\nAnn: Hi."),
        (2, 1, datetime(2024, 2, 1), None),      # lost in transfer
        (3, 1, datetime(2024, 3, 1), " \n "),    # white space only
        (4, 2, datetime(2024, 1, 1), "INT. ROOM\nBob: Yo."),
        (5, 2, datetime(2024, 2, 1), "INT. ROOM\nBob: Yo!"),
    ], "file_id long, script_id long, uploaded_at timestamp, body string")
    assert rows_of(corpus.latest_uploads(files).select("script_id", "file_id")) == [(1, 1), (2, 5)]
