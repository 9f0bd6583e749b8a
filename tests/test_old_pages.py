"""Files of a single-machine collector; the pages are made up for the test."""

import json
import os
import tempfile

import pytest

from talentlake.plans import daily
from talentlake.sources.old_pages import read_old_pages

PAGE = {"source": "Board", "page": None, "url": "u", "status_code": 200, "html": "<p>\n", "collecting_date": "2026-01-02"}


def write(folder, slug, day, text):
    os.makedirs(f"{folder}/{slug}", exist_ok=True)
    with open(f"{folder}/{slug}/{slug}-pages-{day}.json", "w", encoding="utf-8") as f:
        f.write(text)


def test_files_of_every_shape_land_under_their_board_and_day(spark):
    folder = tempfile.mkdtemp(prefix="talentlake-old-")
    write(folder, "códigotec 1", "2026-01-02", json.dumps(PAGE, indent=4))
    write(folder, "c++ 100%", "2026-01-03", json.dumps([PAGE, PAGE, {**PAGE, "page": 2}], indent=4, ensure_ascii=False))
    write(folder, "none", "2026-01-03", "null\n")
    write(folder, "none", "2026-01-04", "[]")
    boards = spark.createDataFrame([("Código.tec 1",), ("CÓDIGO.tec 1",)], "name string")
    landed = daily.import_old_pages(spark, folder, boards, tempfile.mkdtemp(prefix="talentlake-lake-"))
    assert sorted((r.source or "", r.source_slug, r.page or 0, str(r.dt), r.html) for r in landed.collect()) == [
        ("", "c++ 100%", 0, "2026-01-03", "<p>\n"), ("", "c++ 100%", 0, "2026-01-03", "<p>\n"),
        ("", "c++ 100%", 2, "2026-01-03", "<p>\n"), ("CÓDIGO.tec 1", "códigotec 1", 0, "2026-01-02", "<p>\n")]
    write(folder, "broken", "2026-01-04", '[{"page": 1, "ur')
    with pytest.raises(Exception, match="no page objects in .*broken-pages-2026-01-04"):
        read_old_pages(spark, folder, boards).collect()
