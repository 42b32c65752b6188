"""Landed text lines keep their text and order, however files are cut into blocks and runs. All lines are made up."""

import re

import pytest

from tidemark.streaming.text_files import land_text_stream, landed_lines

LINES = ["a,b", "", " blank\t", "Renée 日本", "a,b", "x" * 3000, "", "+%20 &", "end"]


def _text(ends, times):
    return "".join(line + ends[i % len(ends)] for i, line in enumerate(LINES * times))


@pytest.mark.parametrize("ends", [["\n"], ["\r"], ["\r\n"], ["\n", "\r\n", "\n"]])
def test_positions_follow_names_and_places(spark, tmp_path, ends):
    source, out, ck = tmp_path / "some in+put", str(tmp_path / "out"), str(tmp_path / "ck")
    runs = [
        {"one/a 1.txt": _text(ends, 40), "one/a 2.txt": "no end", "two/deep/x.txt": _text(ends, 1)},
        {"one/b/1.txt": _text(ends, 2), "two/deep/y.txt": "", "three/z%41.txt": "only" + ends[0]},
    ]
    for files in runs:
        for name, text in files.items():
            (source / name).parent.mkdir(parents=True, exist_ok=True)
            (source / name).write_bytes(text.encode())
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # so that files are read in several blocks
        try:
            for _ in range(2):
                land_text_stream(spark, str(source), out, ck)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {}
    for name, text in sorted({k: v for files in runs for k, v in files.items()}.items()):
        lines = re.split("\r\n|\r|\n", text)
        want.setdefault(name.split("/")[0], []).extend(lines[:-1] if lines[-1] == "" else lines)
    got = sorted(tuple(r) for r in landed_lines(spark, out).select("feed", "position", "line").collect())
    assert got == sorted((feed, i + 1, line) for feed, lines in want.items() for i, line in enumerate(lines))


def test_files_before_landed_ones_are_refused(spark, tmp_path):
    source, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    (source / "feed").mkdir(parents=True)
    for name in ("b", "a"):
        (source / "feed" / name).write_text("x\n")
        if name == "b":
            land_text_stream(spark, str(source), out, ck)
    with pytest.raises(Exception, match="arrived after"):
        land_text_stream(spark, str(source), out, ck)
