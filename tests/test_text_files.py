"""Text files read in blocks keep their line numbers and bytes."""

from __future__ import annotations
from quarry.plans.films import film_tables
from quarry.sources.text_files import text_files_load, text_lines


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    files = {"a.txt": [f"line {i}" + "x" * (i % 7) for i in range(3000)], "b.txt": ["", "only\r", ""]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{x}\n" for x in lines).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = {(name, i, x) for name, lines in files.items() for i, x in enumerate(lines, 1)}
    assert len(rows) == 3003 and {tuple(r) for r in rows} == expected


def test_other_encodings_keep_their_bytes(spark, tmp_path):
    (tmp_path / "cast.txt").write_bytes("1,2,Zoé\n".encode("latin-1"))
    [row] = text_lines(spark, str(tmp_path), binary=True).collect()
    assert bytes(row.line).decode("latin-1") == "1,2,Zoé"
