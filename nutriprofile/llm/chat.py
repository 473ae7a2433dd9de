"""Chat transcripts from event logs, rendered for training.

A log has a row for each event of a conversation:

* ``message`` opens a message with a role and its first text;
* ``delta`` adds text to the open message, as a streamed answer does;
* ``edit`` replaces the open message's text;
* ``regenerate`` empties it, for the deltas of another try.

Events are sorted by ``seq`` within their conversation and folded into final messages.
Events of equal ``seq`` count in the order of kind, role and text. Before a first message,
other events have nothing to change. Null roles and texts count as empty; rows without a
conversation id form one conversation.

Each message is rendered between control strings. Inside roles and texts a backslash goes
before every character that could end or begin one, so the messages can be read back
exactly. The spans of assistant texts are the loss mask.

Events are streamed in order, so only the open message and one part of a transcript are in
memory, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
#: Characters after which a transcript goes on in another row.
PART = 1 << 22
_MESSAGE = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def fold(events: Iterable[tuple[str | None, str | None, str | None]]) -> Iterator[tuple[str, str]]:
    """Final (role, text) messages of sorted (kind, role, text) events."""
    of, text = None, io.StringIO()
    for kind, role, added in events:
        if kind == "message":
            if of is not None:
                yield of, text.getvalue()
            of = role or ""
        elif of is None or kind not in ("delta", "edit", "regenerate"):
            continue
        if kind != "delta":
            text = io.StringIO()
        if kind != "regenerate":
            text.write(added or "")
    if of is not None:
        yield of, text.getvalue()


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript and its loss mask, as (start, end) in characters."""
    parts, mask, at = [], [], 0
    for role, text in messages:
        head = START + escape(role).replace("\n", "\\\n") + "\n"
        body = escape(text)
        if role == LEARNT_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END, "\n"
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def parse(transcript: str) -> list[tuple[str, str]]:
    """The (role, text) messages that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _MESSAGE.findall(transcript)]


def format_conversations(events: DataFrame) -> DataFrame:
    """Transcripts, as rows of conv_id, part, transcript, and mask as an array of spans.

    ``events`` has conv_id, seq, kind, role and text. A transcript of more than ``PART``
    characters is cut between messages into parts numbered from 0, each with the mask of its
    own text. A conversation without messages has one empty part.
    """
    longest = PART

    def transcripts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conversation, log in groupby(_rows(batches), itemgetter("conv_id")):
            messages = fold((e["kind"], e["role"], e["text"]) for e in log)
            for part, held in enumerate(_parts(messages, longest)):
                transcript, mask = render(held)
                yield {"conv_id": conversation, "part": part, "transcript": transcript, "mask": [{"start": a, "end": b} for a, b in mask]}

    order = ["conv_id", "seq", "kind", "role", "text"]
    return _by_conversation(events.select(*order), order, transcripts, "part int, transcript string, mask array<struct<start: bigint, end: bigint>>")


def transcript_digests(transcripts: DataFrame, in_order: bool = False) -> DataFrame:
    """What a reader gets back from each transcript: turns and learnt text, as counts and digests.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_sha256`` all text under the mask. Lengths are in characters of the original texts,
    ``formatted_chars`` in those of the transcript. With ``in_order``, the parts of a
    transcript are taken to follow each other, as ``format_conversations`` makes them, and
    aren't sorted again; a stored table has to be sorted.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conversation, parts in groupby(_rows(batches), itemgetter("conv_id")):
            n_turns = loss_chars = formatted_chars = 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
            for part in parts:
                text = part["transcript"]
                for role, said in parse(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in part["mask"]:
                    learnt = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(learnt)
                    loss.update(learnt.encode())
                formatted_chars += len(text)
            yield {"conv_id": conversation, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": formatted_chars}

    return _by_conversation(transcripts.select("conv_id", "part", "transcript", "mask"), [] if in_order else ["conv_id", "part"], digests,
                            "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _parts(messages: Iterable[tuple[str, str]], longest: int) -> Iterator[list[tuple[str, str]]]:
    held, size = [], 0
    for role, text in messages:
        more = len(START) + len(role) + len(text) + len(END) + 2
        if held and size + more > longest:
            yield held
            held, size = [], 0
        held.append((role, text))
        size += more
    yield held


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _by_conversation(table: DataFrame, order: list[str], make, made: str) -> DataFrame:
    """Streams the rows of each conversation through ``make``, sorted by the columns ``order`` if there are any."""
    schema = StructType().add("conv_id", table.schema[0].dataType)
    for field in StructType.fromDDL(made):
        schema = schema.add(field)
    types = to_arrow_schema(schema)
    longest = PART

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in make(batches):
            rows.append(row)
            size += len(row.get("transcript", "")) + 100
            if size > longest:
                yield pa.RecordBatch.from_pylist(rows, types)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, types)

    if order:
        table = table.repartition("conv_id").sortWithinPartitions(*order)
    return table.mapInArrow(stream, schema)
