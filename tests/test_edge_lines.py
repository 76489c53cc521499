"""Edge-list grammar, readers, writers and quarantine."""

import csv
import os
import random

from pyspark.sql import functions as F
from edgeloom.sources.csv_tables import one_record_per_line, read_csv_table, read_csv_tables, table_name_for
from edgeloom.session import scratch_path

from helpers import local

# Made-up edge-list lines covering the odd cases of the grammar.
LINES = [
    ("a.txt", 1, "1 2"),
    ("a.txt", 2, "  3\t\t4  extra tokens # note"),
    ("a.txt", 3, ""),
    ("a.txt", 4, "   \t "),
    ("a.txt", 5, "# a comment 1 2"),
    ("a.txt", 6, "007 0008\r"),
    ("a.txt", 7, "5"),
    ("a.txt", 8, "5,6"),
    ("a.txt", 9, "x 6"),
    ("a.txt", 10, "9223372036854775807 -9223372036854775808"),
    ("a.txt", 11, "9223372036854775808 1"),
    ("a.txt", 12, "１ 2"),
    ("a.txt", 13, "1 2"),
    ("b.txt", 1, "2 1"),
    ("b.txt", 2, "4 4"),
    ("b.txt", 3, "-3 +4"),
    ("b.txt", 4, "#"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_csv_tables_are_named_by_file_and_read_as_text(spark):
    folder = local(scratch_path(spark, "csv"))
    os.makedirs(folder)
    path = os.path.join(folder, "people.v2.csv")
    with open(path, "w") as f:
        f.write('id,name,note\n 1 ,"Ann, A.",\n2,"say ""hi""","two\nlines"\n2,"say ""hi""","two\nlines"\n')
    assert table_name_for(path) == "people"
    read_csv_tables(spark, [path])
    rows = spark.table("people").orderBy("name").collect()
    assert [tuple(r) for r in rows] == [
        (" 1 ", "Ann, A.", None),
        ("2", 'say "hi"', "two\nlines"),
        ("2", 'say "hi"', "two\nlines"),
    ]
    assert all(t.simpleString() == "string" for _, t in [(f.name, f.dataType) for f in spark.table("people").schema])


def test_csv_files_without_breaks_in_fields_are_divided(spark, tmp_path):
    rows = [[str(i), f'say "{i}", twice', ""] for i in range(5000)]
    for name, end in (("plain", "\n"), ("returns", "\r\n")):
        with open(tmp_path / name, "w", newline="") as f:
            csv.writer(f, lineterminator=end).writerows([["id", "note", "none"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name in ("plain", "returns"):
            table = read_csv_table(spark, str(tmp_path / name))
            assert table.select(F.spark_partition_id()).distinct().count() > 3
            assert sorted((r.id, r.note, r.none) for r in table.collect()) == sorted((i, note, None) for i, note, _ in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_that_leave_a_field_open_are_noticed(spark, tmp_path):
    rng = random.Random(3)
    for i in range(40):  # made-up fields of awkward characters
        fields = ["".join(rng.choice('a",\n') for _ in range(rng.randrange(5))) for _ in range(3)]
        with open(tmp_path / f"{i}.csv", "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerow(fields)
        assert one_record_per_line(spark, str(tmp_path / f"{i}.csv")) == ("\n" not in "".join(fields)), fields
