"""Chat conversations as training texts: budgeted windows of whole turns with a loss mask.

A turn is written as ``### role: text``, a line end, ``</turn>`` and a line end.
Inside a text, runs of three or more ``#`` and ``</turn>`` get a backslash in
front, and backslashes that stood there are doubled, so the marks can't be
imitated and every text can be read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from re import compile as pattern

import pyarrow as pa
from pyspark.sql import DataFrame

HEAD, END = "### ", "\n</turn>\n"
_CONTROL = pattern(r"(\\*)(#{3,}|</turn>)")
_ESCAPED = pattern(r"(\\+)(#{3,}|</turn>)")
_TOKEN = pattern(r"\w+|[^\w\s]")
_IN_ROLE = {"%": "%25", ":": "%3A", "\n": "%0A"}

WINDOWS = "conv_id long, window long, text string, n_tokens long, repeated int, loss_spans array<struct<start: long, end: long>>"
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn in the template: what stands before its text, the escaped text, and what follows."""
    name = escape("".join(_IN_ROLE.get(c, c) for c in role))
    return f"{HEAD}{name}: ", escape(text), END


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    at = 0
    while at < len(formatted):
        colon = formatted.index(": ", at)
        end = formatted.index(END, colon + 2)
        role = unescape(formatted[at + len(HEAD):colon])
        for char, code in reversed(_IN_ROLE.items()):
            role = role.replace(code, char)
        yield role, unescape(formatted[colon + 2:end])
        at = end + len(END)


class _Windows:
    """Windows of one conversation, built while its turns pass by."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple | None = None
        self.recent: list[tuple] = []  # turns that the next window may repeat
        self.turns: list[tuple] = []
        self.repeated = self.number = self.tokens = self.seen = 0

    def add(self, role: str, text: str) -> tuple | None:
        """Take a turn; gives the window that it no longer fits into, if there is one."""
        turn = (format_turn(role, text), len(_TOKEN.findall(text)) + 4, role == "assistant")
        done = None
        if len(self.turns) > self.repeated and self.tokens + turn[1] > self.budget:
            done = self.close()
            self.turns = [self.system] if self.system else []
            left = self.budget - turn[1] - sum(t[1] for t in self.turns)
            again: list[tuple] = []
            for old in reversed(self.recent):
                left -= old[1]
                if left < 0:
                    break
                again.insert(0, old)
            self.turns += again
            self.repeated, self.tokens = len(self.turns), sum(t[1] for t in self.turns)
        self.turns.append(turn)
        self.tokens += turn[1]
        if self.seen == 0 and role == "system":
            self.system = turn
        elif self.history:
            self.recent = [*self.recent, turn][-self.history:]
        self.seen += 1
        return done

    def close(self) -> tuple:
        parts, spans, at = [], [], 0
        for i, ((head, body, end), _, answers) in enumerate(self.turns):
            if answers and i >= self.repeated:
                spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, end]
            at += len(head) + len(body) + len(end)
        self.number += 1
        return self.number - 1, "".join(parts), self.tokens, self.repeated, spans


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Format conversations as training texts of at most ``budget`` tokens.

    ``conversations`` has conv_id, turn, role and text; further columns are
    ignored. Rows follow each other by turn, then role and text; a null text or
    role is empty, and rows without conv_id are one conversation. Returns a row
    for each window: conv_id, window (from 0), text, n_tokens, repeated (leading
    turns that an earlier window had) and loss_spans (code points of the text
    that count for the loss).

    The running sum of turn tokens decides where a window ends; turns are never
    cut, so one beyond the budget has a window of its own. Later windows repeat
    a leading system turn and then up to ``history`` of the latest turns, as far
    as they fit. Only assistant texts are targets, each in the first window that
    holds it. Tokens are estimated as words and marks, and four for a turn's
    template. Turns stream through a task in order; it holds one window at a
    time, however long a conversation is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "window", "text", "n_tokens", "repeated", "loss_spans"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(),
                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        conv, windows, out, size = None, None, [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for conv_id, role, text in zip(*(batch.slice(at, 256).column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                    if windows is None or conv_id != conv:
                        if windows:
                            out.append((conv, *windows.close()))
                        conv, windows = conv_id, _Windows(budget, history)
                    if done := windows.add(role or "", text or ""):
                        out.append((conv, *done))
                        size += len(done[1])
                    if len(out) >= 1000 or size > 1 << 22:
                        yield batch_of(out)
                        out, size = [], 0
        if windows:
            out.append((conv, *windows.close()))
        if out:
            yield batch_of(out)

    order = ["conv_id", "turn", "role", "text"]
    return conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, WINDOWS)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: a row for each conversation with digests of its turns and of its loss text.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text and line end
    of each turn), loss_chars and loss_sha256 (of all text under the loss mask,
    unescaped), and formatted_chars (of all windows).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, out = None, None, []

        def finished() -> tuple:
            return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for row in batch.slice(at, 64).to_pylist():
                    if state is None or row["conv_id"] != conv:
                        if state:
                            out.append(finished())
                        conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    text = row["text"]
                    for i, (role, said) in enumerate(parse_turns(text)):
                        if i >= row["repeated"]:
                            state[0] += 1
                            state[1].update(f"{role}\n{said}\n".encode())
                    for span in row["loss_spans"]:
                        target = unescape(text[span["start"]:span["end"]])
                        state[2] += len(target)
                        state[3].update(target.encode())
                    state[4] += len(text)
        if state:
            out.append(finished())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) if k else pa.array(c, pa.int64()) for k, c in enumerate(zip(*out))],
                                             [c.split()[0] for c in DIGEST.split(", ")])

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(run, DIGEST)
