"""Lines of text files keep their number however Spark splits the files."""

from __future__ import annotations

import os

from caudal.sources.text_lines import read_text_lines


def _write(folder: str, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content)


def _lines(content: bytes) -> list[str]:
    parts = content.decode().split("\n")
    return parts[:-1] if parts[-1] == "" else parts


def test_lines_are_numbered_across_the_splits_of_a_file(spark, scratch):
    # made-up lines of every length, among them empty ones and carriage returns
    long = "".join(f"{'x' * (i * 7 % 90)} {i}{chr(13) if i % 3 else ''}\n" if i % 11 else "\n" for i in range(3000))
    files = {
        "feed-0/large.csv": long.encode(),
        "feed-0/sub/no end+100%.txt": "a\rb\n\né 中\nlast".encode(),
        "feed-1/large.csv": b"same\nsame\n\n",
        "feed-1/empty.txt": b"",
    }
    _write(f"{scratch}/in", files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = read_text_lines(spark, f"{scratch}/in", f"{scratch}/out").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file_name, r.line_no): r.value for r in rows}
    assert len(got) == len(rows)
    assert got == {(name, i): line for name, content in files.items() for i, line in enumerate(_lines(content), 1)}
    assert spark.read.parquet(f"{scratch}/out/splits").where("file_name = 'feed-0/large.csv'").count() > 10
