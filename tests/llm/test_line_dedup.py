"""Lines that repeat across documents."""

import os

from countwise.llm.line_dedup import LINE_DEDUP_SQL, SortedRuns, drop_repeated_lines, run_line_dedup
from helpers import assert_matches_sql

SCHEMA = "doc_id long, text string, n_lines string, source string"


def _kept(spark, rows, **options):
    """Documents made up for the test, by id, after their repeated lines are dropped."""
    frame = spark.createDataFrame([(doc_id, text, "old", "web") for doc_id, text in rows], SCHEMA)
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in
                   drop_repeated_lines(frame, **options).collect()), key=repr)


def test_whole_table_matches_sql(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        tables = os.path.join(data_root, scale)
        assert_matches_sql(run_line_dedup(spark, tables), LINE_DEDUP_SQL, tables, ["documents"])


def test_lines_are_compared_without_outer_space_and_ascii_case(spark):
    assert _kept(spark, [(3, "\v All Rights Reserved\r\nown line of three"), (1, "all rights reserved\t"),
                         (2, "ALL RIGHTS RESERVED!\nÉTÉ À LA PLAGE"), (4, "été à la plage\nÉtÉ À la PLAGE ")]) == [
        (1, "all rights reserved\t", 1, 0), (2, "ALL RIGHTS RESERVED!\nÉTÉ À LA PLAGE", 2, 0),
        (3, "own line of three", 2, 1), (4, "été à la plage", 2, 1)]


def test_first_document_keeps_all_its_copies(spark):
    again = "a line that comes again"
    assert _kept(spark, [(5, f"{again}\nx\n{again}"), (9, f"{again}\n\n{again}\nend\n{again}")]) == [
        (5, f"{again}\nx\n{again}", 3, 0), (9, "\nend", 5, 3)]


def test_nulls_repeated_rows_and_repeated_ids(spark):
    line = "the same long line"
    assert _kept(spark, [(None, line), (None, f"{line}\nmore of it"), (7, None), (7, line), (7, line), (8, "")]) == sorted([
        (None, line, 1, 0), (None, f"{line}\nmore of it", 2, 0), (7, "", 1, 0), (7, "", 1, 1), (7, "", 1, 1),
        (8, "", 1, 0)], key=repr)
    assert _kept(spark, []) == []


def test_long_text_and_common_line(spark):
    common = "subscribe to our newsletter"
    long_text = "\n".join(f"line number {i}\n{common}" for i in range(40_000))
    kept = {row[0]: row[1:] for row in _kept(spark, [(0, common), (1, long_text)] + [(i, common) for i in range(2, 300)])}
    assert kept[1] == ("\n".join(f"line number {i}" for i in range(40_000)), 80_000, 40_000)
    assert all(kept[i] == ("", 1, 1) for i in range(2, 300))


def test_runs_are_merged_and_remember_all_keys(spark, scratch):
    runs = SortedRuns(spark, scratch, fanout=2)
    for batch in range(5):
        keys = spark.range(batch * 3, batch * 3 + 5).selectExpr("id AS key_1", "-id AS key_2", f"{batch}L AS __id")
        runs.add(runs.unseen(keys))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    first = {row.key_1: row["__id"] for row in runs.close().collect()}
    assert first == {key: max(0, (key - 2) // 3) for key in range(17)}
