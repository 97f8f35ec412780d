"""Licences by notice and by nearest directory, on a tree made up for the test."""

from pyspark.sql import functions as F

from feedpulse.llm import licences


def test_notices_and_nearest_directory(spark):
    mit, gpl = "Released under the MIT License.", "<p>This work is licensed under the <b></b> GNU General Public License, version 3.</p>"
    files = [(1, "r/LICENSE", mit, "MIT", "notice"), (2, "r/a/x.py", "code", "MIT", "r"), (3, "r/a/b/COPYING.txt", gpl, "GPL-3.0", "notice"),
             (4, "r/a/b/c/y.py", "code", "GPL-3.0", "r/a/b"), (5, "r/a/z.py", "Text.\nLicensed under the Apache License, Version 2.0. More text", "Apache-2.0", "notice"),
             (6, "r/a/w.py", None, "MIT", "r"), (7, "q/x", "", None, None), (8, None, "code", None, None), (9, None, mit.upper(), "MIT", "notice"),
             (10, "ra/x", "You need a driving licence for this sort of car.", None, None), (11, "s/en/", mit, "MIT", "notice"), (12, "s/en/1", "x", "MIT", "s/en"),
             (13, "top", "x", None, None), (14, "/".join("d" * 20_000), "<" * 50_000, None, None), (2, "r/a/x.py", "code", "MIT", "r")]
    df = spark.createDataFrame([(*f[:3], "old") for f in files], "id long, path string, text string, licence string")
    got = licences.scan(df, F.col("path"), F.col("text")).collect()
    assert sorted((r.id, r.licence or "", r.found_in or "") for r in got) == sorted((f[0], f[3] or "", f[4] or "") for f in files)
    assert licences.scan(df.limit(0), F.col("path"), F.col("text")).count() == 0
