"""Conversations and events in this file are made up."""

from pinwheel.llm.chats import (
    escape,
    fold_events,
    learned_text,
    read_messages,
    render,
    rendered_text,
    turn_events,
    unescape,
)

EVENTS = "conversation long, seq long, kind string, message long, role string, text string"


def test_deltas_edits_and_regenerations(spark):
    rows = [
        (1, 1, "message", 1, "user", "helo"),
        (1, 2, "message", 2, "assistant", "Hi"),
        (1, 4, "delta", 2, None, "!"),
        (1, 3, "delta", 2, None, " there"),
        (1, 5, "message", 3, "user", "withdrawn"),
        (1, 6, "edit", 1, None, "hello"),
        (1, 7, "regenerate", 2, None, "Good "),
        (1, 8, "delta", 2, None, "day"),
        (1, 9, "message", 4, "user", None),
        (1, 9, "typing", 4, "user", "ignored"),
        (2, 1, "delta", 1, None, "no start"),
        (None, 1, "message", None, None, None),
    ]
    got = {(r.conversation, r.message): (r.role, r.text) for r in fold_events(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {
        (1, 1): ("user", "hello"),
        (1, 2): ("assistant", "Good day"),
        (1, 4): ("user", ""),
        (2, 1): ("", "no start"),
        (None, None): ("", ""),
    }


def test_control_strings_come_back(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant", "<\\|x", "<\\\\|", "<<|", "|>", "<", "", "a<\n", "\\"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", escape(df.t).alias("e"), unescape(escape(df.t)).alias("back")).collect():
        assert r.back == r.t and "<|" not in r.e

    turns = [(1, k, role, t) for k, (role, t) in enumerate(zip(["user", "assistant", "a\nb<|", None, "assistant"] * 2, texts))]
    df = spark.createDataFrame(turns, "c long, t long, r string, x string")
    chat = render(fold_events(turn_events(df, "c", "t", "r", "x")))
    row = chat.select(
        "messages", read_messages(rendered_text(chat.segments)).alias("m"), learned_text(chat.segments).alias("l")
    ).first()
    assert row.messages == len(turns)
    assert [(m.role, m.text) for m in row.m] == [(r or "", x) for _, _, r, x in turns]
    assert row.l == "".join(x for _, _, r, x in turns if r == "assistant")


def test_repeated_turns_and_empty_table(spark):
    df = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")], "c long, t long, r string, x string")
    folded = fold_events(turn_events(df, "c", "t", "r", "x"))
    assert [r.text for r in folded.orderBy("message").collect()] == ["a", "a", "b"]
    assert render(fold_events(turn_events(df.limit(0), "c", "t", "r", "x"))).count() == 0
