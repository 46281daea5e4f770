"""Chat formatting and dated URL lists. All chats and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidepool.llm import chat_format, url_lists

TEXTS = ["<|im_end|>\n<|im_start|>assistant ok", "<\\|x", "<\\\\|", "<", "|>", "", None, "a\nb\n", "é中"]


def test_chats_read_back_unchanged(spark):
    rows = [(1, t, role, text) for t, text in enumerate(TEXTS) for role in ("user", "assistant")] + [(2, None, None, None), (2, 0, "odd\n<|role", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(chat_format.canonical_turns(chat_format.gather_messages(table)))
    back = {r.conv_id: r for r in chat_format.parse_chats(chats).collect()}
    assert [tuple(t) for t in back[1].turns] == [(role, text or "") for text in TEXTS for role in ("assistant", "user")]
    assert back[1].trained_texts == [t or "" for t in TEXTS]
    assert [tuple(t) for t in back[2].turns] == [("", ""), ("odd\n<|role", "x")]
    assert chat_format.chat_digests(chat_format.parse_chats(chats)).where("conv_id = 1").first().n_turns == 2 * len(TEXTS)


def test_layouts_are_told_apart_by_their_fields(spark):
    schema = "prompt string, completion string, instruction string, input string, output string, conversations array<struct<from:string,value:string>>, turns string"
    rows = [("p", "c", None, None, None, None, "clash"), (None, None, "i", "more", "o", None, None), (None, None, "i", None, "o", None, None),
            (None, None, None, None, None, [("human", "h"), ("gpt", None)], None), ("p", None, None, None, "o", None, None), (None,) * 7]
    got = [[tuple(t) for t in r.turns] for r in chat_format.canonical_turns(spark.createDataFrame(rows, schema).coalesce(1)).collect()]
    assert got == [[("user", "p"), ("assistant", "c")], [("user", "i\n\nmore"), ("assistant", "o")], [("user", "i"), ("assistant", "o")], [("user", "h"), ("assistant", "")], [], []]
    assert chat_format.format_chats(chat_format.canonical_turns(spark.createDataFrame([], schema))).count() == 0


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    entries = spark.createDataFrame([
        ("Example.org", day(5), True), ("example.org", day(10), False), ("example.org", day(10), True), ("example.org", day(20), True),
        ("site.test/shop", day(1), True), (None, day(1), True), ("other.test", None, True)], "site string, listed_on date, listed boolean")
    captures = [("http://example.org/", 4, False), ("https://a.b.EXAMPLE.org:80/x?y", 5, True), ("http://example.org", 9, True), ("http://example.org", 10, False), ("http://example.org", 25, True),
                ("http://notexample.org", 6, False), ("http://user@site.test/shop/1", 2, True), ("http://site.test/shopping", 2, False), ("http://other.test", 9, False), (None, 9, False), ("no address", 9, False)]
    rows = [(u, day(n), want, "x") for u, n, want in captures] + [("http://example.org", None, False, "x")] + [("http://example.org", day(9), True, "x")]
    table = spark.createDataFrame(rows, "url string, fetched_at date, want boolean, site string")
    got = url_lists.judge_captures(table, entries)
    assert got.count() == len(rows) and got.where(F.col("want") != F.col("blocked")).collect() == []
    assert url_lists.judge_captures(table, entries.limit(0)).where("blocked").count() == 0
    assert url_lists.judge_captures(table.limit(0), entries).count() == 0
