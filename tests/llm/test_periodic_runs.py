"""Stretches of words that repeat themselves."""

import hashlib
import random

from countwise.llm.periodic_runs import find_runs, periodic_runs, run_report


def plain_runs(words, least, times):
    """All runs, by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // times + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place > start and place + period - start >= max(least, times * period):
                found.setdefault((start, place + period - start), period)
            place += 1
    return [(start, length, period) for start, period, length in
            sorted((start, period, length) for (start, length), period in found.items())]


def test_matches_comparison_at_every_distance():
    draw = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 5)):  # made-up texts of few words, most with a periodic tail
            words = [bytes([97 + draw.randrange(draw.choice((1, 2, 4)))]) for _ in range(draw.randint(0, 50))]
            tail = words[-draw.randint(1, 7):] * draw.randint(0, 6)
            texts.append(words + tail + words[:draw.randint(0, 5)])
        for least, times in ((6, 4), (2, 2), (5, 3)):
            assert find_runs(texts, least, times) == [plain_runs(text, least, times) for text in texts]


def test_runs_and_collapsed_text(spark):
    documents = spark.createDataFrame([(1, "say it  go on go on go on go\ton now", 7), (2, None, 8), (3, "", 9),
                                       (3, "é é é é é é é é é é é é", 9)],
                                      "id int, body string, runs int")
    rows = periodic_runs(documents, text_col="body").collect()
    assert [[tuple(run) for run in row.runs] for row in rows] == [[(2, 8, 2)], [], [], [(0, 6, 1)]]
    assert [row.collapsed for row in rows] == ["say it go on now", "", "", "é é"]
    assert [row.body for row in rows] == [row.body for row in documents.collect()]


def test_report_names_the_most_repetitive_run(spark):
    text = "a a a a a a b c b c b c b c b c b c z z z z z z"
    rows = {r.doc_id: r for r in run_report(spark.createDataFrame(
        [(1, text), (2, "nothing here")], "doc_id long, text string")).collect()}
    assert tuple(rows[1])[1:6] == (3, 0, 6, 1, 6000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,6,1\n6,12,2\n18,6,1\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b c z").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)


def test_long_text_and_empty_table(spark):
    text = "x y z " * 100_000
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 300_000, 3)
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
