"""CSV deliveries whose headers differ, and values that look like anything but themselves."""

from __future__ import annotations

import io

from triplake.sources.headed_csv import list_files, parse_csv
from triplake.sources.tables import delivery_of_file, read_trip_csv


def parsed(text: str, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for rows in parse_csv(io.BytesIO(text.encode()), list(columns)) for row in rows.to_pylist()]


def test_columns_follow_the_header():
    assert parsed(' ,a,b\n7,x,""\n8,,"q""uo\nte, ,"\n', "b", "_c0", "a", "other") == [("", "7", "x", None), ('q"uo\nte, ,', "8", None, None)]
    assert parsed("﻿b,a\r\n1,2\r\n", "_c0", "a", "b") == [(None, "2", "1")]
    assert parsed("", "a") == parsed("a\n", "a") == []


def test_cut_and_surplus_lines_stay():
    assert parsed('a,b,c\n1,2,3\n4,"5\n6"\n7,8,9,10\n', "a", "b", "c") == [("1", "2", "3"), ("4", "5\n6", None), ("7", "8", "9")]


def test_values_that_look_like_a_header_are_values(spark, tmp_path):
    header = "tpep_pickup_datetime,tpep_dropoff_datetime,store_and_fwd_flag"
    for delivery in (3, 4):
        (tmp_path / f"file_id={delivery}").mkdir()
        (tmp_path / f"file_id={delivery}" / "part.csv").write_text(f'{header}\n2024-03-01 10:00:00,,"{header}"\n,not a time,N\n')
    (tmp_path / "_SUCCESS").write_text("")
    found = read_trip_csv(spark, str(tmp_path), delivery_of_file()).collect()
    assert sorted((r.file_id, r.store_and_fwd_flag, r.tpep_pickup_datetime is None) for r in found) == [(3, "N", True), (3, header, False), (4, "N", True), (4, header, False)]
    assert [size for _, size in list_files(f"file:{tmp_path}/*/part.csv")] == [len(f'{header}\n2024-03-01 10:00:00,,"{header}"\n,not a time,N\n')] * 2
