"""Loading a comment export from CSV files with columns in any order."""

import csv
import io
import os
import random

import pytest

from flickfactor.plans.ingest import load_comment_csv
from flickfactor.plans.workspace import run_folder

HEADER = ["index", "video_id", "comment_text", "create_time", "comment_user_uid", "desc", "tag"]
draw = random.Random(4)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def as_csv(rows, header, line_end="\n"):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow(header)
    writer.writerows([[row[name] for name in header] for row in rows])
    return out.getvalue()


def load(spark, folder):
    paths = load_comment_csv(spark, folder, run_folder(spark, "test-load"))
    return {name: spark.read.parquet(path).collect() for name, path in paths.items()}


def test_any_column_order_and_any_text(spark):
    # Made-up comments of characters that CSV treats in a special way.
    parts = ["a", " ", '"', '""', ",", "\n", "\r\n", "\r", "\\", "é", "日本", "#", "'", "\t", "x,y", "\\\""]
    rows = [dict(zip(HEADER, [str(k), str(k % 7), "".join(draw.choice(parts) for _ in range(draw.randint(0, 12))), str(1_600_000_000 + k),
                              str(10**18 + k), draw.choice(["", " d "]), "#t"])) for k in range(600)]
    folder = run_folder(spark, "test-export")
    write(folder, "a.csv", as_csv(rows[:200], HEADER))
    write(folder, "b.csv", as_csv(rows[200:400], HEADER[::-1]))
    write(folder, "c.csv", as_csv([row | {"more": "1"} for row in rows[400:]], ["more", *HEADER[3:], *HEADER[:3]]))
    write(folder, "d.csv", "")
    write(folder, "e.csv", ",".join(HEADER) + "\n")
    tables = load(spark, folder)
    assert not tables["malformed"] and not tables["quarantine"]
    got = {r.row_id: (r.video_id, r.comment_text, r.user_id, r.description, r.tag) for r in tables["comments"]}
    assert got == {int(r["index"]): (int(r["video_id"]), r["comment_text"] or None, int(r["comment_user_uid"]), r["desc"] or None, r["tag"]) for r in rows}


def test_carriage_returns_end_lines(spark):
    rows = [dict(zip(HEADER, ["1", "2", "two\r\nlines", "5", "7", "d", "t"]))]
    folder = run_folder(spark, "test-export")
    write(folder, "a.csv", as_csv(rows, HEADER, "\r\n"))
    row = load(spark, folder)["comments"][0]
    assert (row.comment_text, row.tag) == ("two\r\nlines", "t")


def test_malformed_records_keep_their_text(spark):
    folder = run_folder(spark, "test-export")
    bad = ['1,2,"a ""b""\nsecond line",12:30,7,d,t', "x,2,t,5,7,d,t", "3,2.5,t,5,7,d,t", "4,2,too,few", "5,2,one,5,7,d,t,more"]
    good = ["6,,,,7,,", "7,2,t,5,NA,d,t", "8,2,t,5,12a,d,t", "6,,,,7,,"]
    write(folder, "a.csv", "\n".join([",".join(HEADER), *bad, *good]) + "\n")
    tables = load(spark, folder)
    assert sorted(r.raw_record for r in tables["malformed"]) == sorted(bad)
    assert {r.row_id: r.reason for r in tables["quarantine"]} == {7: "missing_uid", 8: "bad_uid"}
    assert [tuple(r) for r in tables["comments"]] == [(6, None, None, None, 7, None, None)]


def test_a_file_without_an_expected_column_is_refused(spark):
    folder = run_folder(spark, "test-export")
    write(folder, "a.csv", ",".join(HEADER) + "\n1,2,t,5,7,d,t\n")
    write(folder, "b.csv", "index,video_id,text\n1,2,t\n")
    with pytest.raises(ValueError, match="comment_text.*b.csv"):
        load(spark, folder)
