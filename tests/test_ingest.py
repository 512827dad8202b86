"""Tests for ingesting CSV files from disk. The malformed records are synthetic."""

import pytest
from seatcast.sources.csv_feeds import read_lines


@pytest.fixture
def exports(tmp_path):
    csv_files = {
        "labelled/a.csv": "doj,srcid,destid,final_seatcount\n2024-01-01,1,2,7\n2024-02-30,1,2,7\n",
        "labelled/b.csv": "final_seatcount,destid,srcid,doj\r\n8,4,3,2024-01-02\r\n",
        "scoring/c.csv": 'route_key,doj,srcid,destid\n\n"k,1",2024-01-03,5,6\n',
    }
    for name, text in csv_files.items():
        path = tmp_path / "data" / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return tmp_path / "data"


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 2001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 2000 and all(row.line_no == int(row.line) for row in lines)
