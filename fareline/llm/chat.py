"""Chat formatting by incremental rendering, with a loss mask over assistant texts.

A chat template is a black box from a list of ``{"role", "text"}`` messages to one string.
The formatter renders each prefix of a conversation and compares successive outputs: what
a longer prefix adds is the span of its last turn. Rendering the same prefix once more
with a marker in place of the last text shows where that text lies inside the span. A
template whose output for a longer prefix does not begin with the shorter one's output
rewrites history; such a piece is flagged and gets no spans, since no mask would hold.

Long conversations are cut into pieces of ``TURNS_PER_PIECE`` turns, each an example of
its own, so the work grows in proportion to the turns. A later piece first repeats the system
turns that open the conversation and, from a user turn on, up to ``CONTEXT`` turns before the
cut. This context carries no loss; a template that renders it otherwise than the piece before
did rewrites history. Conversations stream through sorted
partitions and are never held whole, whatever their length. Turns are ordered by turn
number, then role and text; repeated turns stay. NULL roles and texts count as empty,
rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import arrow_schema

TURNS_PER_PIECE = 64
CONTEXT = 8
MARKER = "\ue000"

# Control strings of the template; inside texts a backslash after the first character defuses them.
CONTROL = r"(/?(?:s>|INST\]|SYS\]|ROLE\]))"
LIVE = re.compile(r"([<\[]\\*)" + CONTROL)
DEFUSED = re.compile(r"([<\[]\\*)\\" + CONTROL)
TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[SYS\] (?P<system>.*?) \[/SYS\]"
                  r"|\[ROLE\] (?P<role>.*?) \[/ROLE\] (?P<text>.*?) </s>| (?P<assistant>.*?) </s>", re.DOTALL)

FORMATTED = """conv_id bigint, piece bigint, context int, text string, rewrites_history boolean,
    turns array<struct<role:string,start:bigint,end:bigint,text_start:bigint,text_end:bigint,loss:boolean>>"""


def escape(text: str) -> str:
    return LIVE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return DEFUSED.sub(r"\1\2", text)


def instruct_template(messages: list[dict]) -> str:
    """``[INST] user [/INST] assistant </s>``, with tags for system and other roles."""
    out = []
    for m in messages:
        text = escape(m["text"])
        out.append({"user": f"[INST] {text} [/INST]", "system": f"[SYS] {text} [/SYS]",
                    "assistant": f" {text} </s>"}.get(
                        m["role"], f"[ROLE] {escape(m['role'])} [/ROLE] {text} </s>"))
    return "".join(out)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of :func:`instruct_template`'s output."""
    for found in TURN.finditer(formatted):
        role, text = found["role"], found["text"]
        if role is None:
            role, text = found.lastgroup, found[found.lastgroup]
        yield unescape(role), unescape(text)


def context_of(messages: list[dict]) -> list[int]:
    """Places of the turns that the next piece repeats."""
    opening = next((i for i, m in enumerate(messages) if m["role"] != "system"), len(messages))
    recent = range(max(opening, len(messages) - CONTEXT), len(messages))
    user = next((i for i in recent if messages[i]["role"] == "user"), len(messages))
    return [*range(min(opening, CONTEXT)), *range(user, len(messages))]


def format_piece(messages: list[dict], template: Callable[[list[dict]], str], learnt: Iterable[str] = ("assistant",),
                 context: Sequence[str | None] = ()) -> dict:
    """The rendered messages with the span of each turn and of its text. The first messages are
    the ``context``, given as the piece before rendered it."""
    before, turns = "", []
    for i, message in enumerate(messages):
        now = template(messages[:i + 1])
        marked = template([*messages[:i], {**message, "text": MARKER}])
        at = marked.find(MARKER, len(before))
        rewritten = i < len(context) and context[i] != now[len(before):]
        if rewritten or not now.startswith(before) or at < 0 or now[:at] != marked[:at]:
            return {"text": template(messages), "rewrites_history": True, "turns": []}
        turns.append({"role": message["role"], "start": len(before), "end": len(now), "text_start": at,
                      "text_end": at + len(now) - len(marked) + len(MARKER), "loss": i >= len(context) and message["role"] in learnt})
        before = now
    return {"text": before, "rewrites_history": False, "turns": turns}


def format_conversations(conversations: DataFrame, template: Callable[[list[dict]], str] = instruct_template,
                         turns_per_piece: int = TURNS_PER_PIECE) -> DataFrame:
    """One row per piece, pieces of a conversation in order and next to each other."""
    kind = arrow_schema(FORMATTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, piece, messages, context, out = None, 0, [], [], []
        close = lambda: out.append({"conv_id": conversation, "piece": piece, "context": len(context),
                                    **format_piece(messages, template, context=context)})
        for batch in batches:
            for row in batch.to_pylist():
                if messages and row["conv_id"] != conversation:
                    close()
                    piece, messages, context = 0, [], []
                elif len(messages) - len(context) == turns_per_piece:
                    close()
                    text, spans, kept = out[-1]["text"], out[-1]["turns"], context_of(messages)
                    # Without spans the piece rewrites history, and so do all after it.
                    context = [text[spans[i]["start"]:spans[i]["end"]] if spans else None for i in kept]
                    piece, messages = piece + 1, [messages[i] for i in kept]
                conversation = row["conv_id"]
                messages.append({"role": row["role"] or "", "text": row["text"] or ""})
            yield pa.RecordBatch.from_pylist(out, schema=kind)
            out = []
        if messages:
            close()
        yield pa.RecordBatch.from_pylist(out, schema=kind)

    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, FORMATTED))


DIGESTS = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, rewrites_history boolean"""


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats the conversations and reads turns and masked text back from the output.

    Pieces arrive as :func:`format_conversations` leaves them, a conversation's together and
    in order, so its digests are updated piece by piece.
    """
    kind = arrow_schema(DIGESTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, turns, loss = None, None, None

        def closed() -> list[dict]:
            return [] if state is None else [{**state, "turns_sha256": turns.hexdigest(),
                                              "loss_sha256": loss.hexdigest()}]
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or row["piece"] == 0:
                    out += closed()
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    state = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0,
                             "rewrites_history": False}
                for role, text in islice(parse(row["text"]), row["context"], None):
                    state["n_turns"] += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for turn in row["turns"]:
                    if turn["loss"]:
                        text = unescape(row["text"][turn["text_start"]:turn["text_end"]])
                        state["loss_chars"] += len(text)
                        loss.update(text.encode())
                repeated = row["turns"][row["context"] - 1]["end"] if row["context"] and row["turns"] else 0
                state["formatted_chars"] += len(row["text"]) - repeated
                state["rewrites_history"] |= row["rewrites_history"]
            yield pa.RecordBatch.from_pylist(out, schema=kind)
        yield pa.RecordBatch.from_pylist(closed(), schema=kind)

    return format_conversations(conversations).mapInArrow(run, DIGESTS)
