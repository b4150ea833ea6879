"""Large CSV and line files read by several tasks."""

import csv
import math

import pytest
from loanlens.sources.lines import read_lines

#: Made up for the test: fields that break careless readers.
FIELDS = ['say "hi"', "a,b", "two\nlines", 'both "x,\n\n"y"', " outer ", "back\\slash", "\\", '"', "Grüße 你好", "", "plain", "tab\there", "end\r\nmark",
          "#x", "\t", "long " * 9000 + "\n" * 50]


@pytest.fixture()
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows(rows)


def test_lines_of_a_large_file_are_numbered(spark, scratch, small_ranges):
    lines = [f"line {i} " * (i % 9) for i in range(5000)]
    for name, text in {"a.txt": "\n".join(lines) + "\n", "b.txt": "x\n\ny", "c.txt": ""}.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    got = read_lines(spark, f"{scratch}/*.txt")
    rows = sorted((r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in got.collect())
    assert rows == [("a.txt", i + 1, line) for i, line in enumerate(lines)] + [("b.txt", 1, "x"), ("b.txt", 2, ""), ("b.txt", 3, "y")]
