"""Streaming ingest equals the batch result, also across a stop and restart."""

import os

from pyspark.sql import functions as F

from edgeloom import streaming as st
from edgeloom.plans.jobs import canonical_line_counts
from edgeloom.session import scratch_path

from helpers import local


def write_files(folder, files):
    folder = local(folder)
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)


def test_edge_ingest_restart_neither_loses_nor_repeats(spark):
    source = scratch_path(spark, "src")
    table = scratch_path(spark, "table")
    progress = scratch_path(spark, "progress")
    # Made-up edge-list files, including a bad line and a comment.
    first = {"a.txt": "1 2\n2 1\n# c\nbad\n", "b.txt": "3 4\n4 4\n"}
    second = {"c.txt": "1 2\n5 6 9\n"}
    write_files(source, first)
    st.run_to_completion(st.start_edge_ingest(spark, source, table, progress, files_per_batch=1))
    write_files(source, second)
    st.run_to_completion(st.start_edge_ingest(spark, source, table, progress, files_per_batch=1))
    got = sorted(tuple(r) for r in st.edge_table(spark, table).collect())
    assert got == [(1, 2, 3), (3, 4, 1), (4, 4, 1), (5, 6, 1)]
    bad = [(os.path.basename(r.file_name), r.line_no, r.reason) for r in st.quarantine_table(spark, table).collect()]
    assert bad == [("a.txt", 4, "too_few_tokens")]


def test_a_replayed_batch_counts_once(spark):
    source, table, progress = (scratch_path(spark, name) for name in ("src", "table", "progress"))
    # Made-up edge-list files: every one names the link 1-2 once, and a link of its own.
    write_files(source, {f"{i}.txt": f"1 2\n{i} {i}\r\nbad\n" for i in range(10, 18)})
    run = lambda: st.run_to_completion(st.start_edge_ingest(spark, source, table, progress, files_per_batch=2))
    expected = [(1, 2, 8), *((i, i, 1) for i in range(10, 18))]
    run()
    assert sorted(tuple(r) for r in st.edge_table(spark, table).collect()) == expected
    written = spark.read.parquet(f"{table}/edges").count()
    for query in ("edges", "quarantine"):
        for name in ("3", ".3.crc"):  # as if the run had stopped between writing its last batch and committing it
            os.remove(f"{local(progress)}/{query}/commits/{name}")
    run()
    assert spark.read.parquet(f"{table}/edges").count() == written + 3
    assert sorted(tuple(r) for r in st.edge_table(spark, table).collect()) == expected
    assert st.quarantine_table(spark, table).count() == 8


def test_nothing_arrived_gives_an_empty_table(spark):
    source, table = scratch_path(spark, "src"), scratch_path(spark, "table")
    write_files(source, {})
    st.run_to_completion(st.start_edge_ingest(spark, source, table, scratch_path(spark, "progress")))
    assert st.edge_table(spark, table).collect() == [] == st.quarantine_table(spark, table).collect()


def test_weight_merge_and_daily_strength(spark, small_tables):
    rows = spark.read.parquet(os.path.join(small_tables, "weighted_edges.parquet"))
    source = scratch_path(spark, "arrivals")
    rows.repartition(5).write.parquet(source)
    table = scratch_path(spark, "weights")
    st.run_to_completion(st.start_weight_merge(spark, source, table, scratch_path(spark, "p1"), files_per_batch=2))
    got = st.weight_table(spark, table)
    expected = rows.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.sum("weight").alias("total_weight"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    daily = scratch_path(spark, "daily")
    st.run_to_completion(st.start_daily_strength(spark, source, daily, scratch_path(spark, "p2"), files_per_batch=2))
    total = st.daily_strength_table(spark, daily).agg(F.sum("strength")).collect()[0][0]
    assert total == 2 * rows.agg(F.sum("weight")).collect()[0][0]


def test_late_rows_join_bursts_across_a_restart(spark):
    source, table, progress = (scratch_path(spark, name) for name in ("arrivals", "bursts", "progress"))
    day = lambda n: f"timestamp_micros({n} * 86400000000L)"

    def arrive(*rows):
        parts = [f"SELECT {a}L AS src, {b}L AS dst, {w}L AS weight, {day(d)} AS seen_at" for a, b, w, d in rows]
        spark.sql(" UNION ALL ".join(parts)).coalesce(1).write.mode("append").parquet(source)
        st.run_to_completion(st.start_bursts(spark, source, table, progress))
        rows = spark.read.parquet(table).selectExpr("a", "b", "unix_date(date(started))", "unix_date(date(ended))", "rows", "weight")
        return sorted(map(tuple, rows.collect()))

    assert arrive((1, 2, 1, 100), (2, 1, 2, 130), (2, 1, 2, 130), (5, 5, 1, 7)) == [(1, 2, 100, 100, 1, 1), (1, 2, 130, 130, 2, 4), (5, 5, 7, 7, 1, 1)]
    assert arrive((1, 2, 8, 115), (1, 2, 1, 60)) == [(1, 2, 60, 60, 1, 1), (1, 2, 100, 130, 4, 13), (5, 5, 7, 7, 1, 1)]
    assert st.bursts(spark.read.parquet(source)).count() == 3
