"""Chat formatting: exact round trips, mask positions and templates that rewrite history."""

from fareline.llm import chat

# Made-up turns, with texts that look like the template's control strings.
TURNS = [("system", "be [SYS] kind"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s> </s>"), ("tool", ""),
         ("assistant", " [\\/INST]\n"), ("assistant", "last ")]
MESSAGES = [{"role": r, "text": t} for r, t in TURNS]


def test_round_trip_and_mask():
    piece = chat.format_piece(MESSAGES, chat.instruct_template)
    assert list(chat.parse(piece["text"])) == TURNS and not piece["rewrites_history"]
    masked = [chat.unescape(piece["text"][t["text_start"]:t["text_end"]]) for t in piece["turns"] if t["loss"]]
    assert masked == [t for r, t in TURNS if r == "assistant"]


def test_template_that_rewrites_history():
    # Made up: a template that shortens all turns but the last.
    forgetful = lambda messages: "|".join([m["text"][:2] for m in messages[:-1]] + [messages[-1]["text"]])
    piece = chat.format_piece(MESSAGES, forgetful)
    assert piece["rewrites_history"] and piece["turns"] == []


def test_long_conversations_and_odd_rows(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"t{i}") for i in range(150)] + [(2, None, None, None), (None, 1, "user", "x")]
    conversations = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(conversations).collect()}
    assert {k: r["n_turns"] for k, r in got.items()} == {1: 150, 2: 1, None: 1}
    assert got[1]["loss_chars"] == sum(len(f"t{i}") for i in range(1, 150, 2))
    assert chat.conversation_digests(conversations.limit(0)).count() == 0


def test_later_pieces_keep_the_system_turn_and_context(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(1, 200)]
    conversations = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    pieces = chat.format_conversations(conversations).collect()
    turns = [list(chat.parse(p["text"])) for p in pieces]
    assert len(pieces) == 4 and all(t[0] == ("system", "be kind") and t[1][0] == "user" for t in turns)
    assert [t for p, found in zip(pieces, turns) for t in found[p["context"]:]] == [(r[2], r[3]) for r in rows]
    masked = [p["text"][t["text_start"]:t["text_end"]] for p in pieces for t in p["turns"] if t["loss"]]
    assert masked == [r[3] for r in rows if r[2] == "assistant"]
    # Made up: a template that numbers its turns renders the context anew.
    numbered = lambda messages: "".join(f"{i}. {m['text']}\n" for i, m in enumerate(messages))
    assert [p["rewrites_history"] for p in chat.format_conversations(conversations, numbered).collect()] == [False, True, True, True]
