"""CSV files with different headers read as one table.  The files are made up."""

import gzip
import os
import tempfile

from martwright.sources.files import read_csv_by_header


def test_values_follow_their_own_header_and_rows_are_scanned_once(spark):
    root = tempfile.mkdtemp(prefix="martwright-headers-")
    files = {"a.csv": 'a,b\n1,x\n2,"y\nz"\n', "b.csv": '﻿b,a\nx,3\n', "c.csv": 'b\r\nonly b\r\n', "d.csv": "", "e.csv": "a,b",
             "f.csv": '"odd\nname",b,a\n0,"say ""hi""",4\n', "g.csv": "a,b\n5,\n6,\"\"\n"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    with gzip.open(os.path.join(root, "h.csv.gz"), "wt") as out:
        out.write("b,a\npacked,7\n")
    table = read_csv_by_header(spark, f"{root}/*", ["a", "b"])
    got = sorted(((r.a, r.b, r.src_path.rpartition("/")[2]) for r in table.collect()), key=str)
    assert got == [("1", "x", "a.csv"), ("2", "y\nz", "a.csv"), ("3", "x", "b.csv"), ("4", 'say "hi"', "f.csv"), ("5", None, "g.csv"),
                   ("6", "", "g.csv"), ("7", "packed", "h.csv.gz"), (None, "only b", "c.csv")]
    assert "Join" not in table._jdf.queryExecution().toString() and "Exchange" not in table._jdf.queryExecution().toString()
