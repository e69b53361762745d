"""The HTML cleaner on real-sized web pages, against plain Python."""

from __future__ import annotations

import os
import re

import pytest

from boardloom.functions.text import HTML_ENTITIES, html_to_text


def clean(text):
    if text is None:
        return None
    for entity, plain in HTML_ENTITIES:
        text = text.replace(entity, plain)
    text = re.sub(r"<[^>]*>", " ", text)
    text = re.sub(r"[ \t\n\r\f]+", " ", text).strip(" ")
    return text or None


def test_pages_clean_like_python(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01", "pages.parquet")
    if not os.path.exists(path):
        pytest.skip("no pages table")
    rows = spark.read.parquet(path).select("page_id", "html", html_to_text("html").alias("text")).collect()
    assert rows
    for r in rows:
        assert r["text"] == clean(r["html"]), r["page_id"]
