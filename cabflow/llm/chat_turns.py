"""Recovering the turns of chat transcripts that were saved as plain text.

A hidden Markov model reads a transcript line by line.  Its states are the
speakers, each on the first or a later line of a turn; what it sees of a line is
the kind of speaker marker, a question mark at the end, a blank line before
and the length.  The most likely speakers (Viterbi) give the turns, which are rendered in
one canonical format.  The probabilities are counted from labelled transcripts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that transcripts give to each role, in lower case.
SPEAKERS = {
    "system": ("system", "context", "instructions"),
    "user": ("user", "human", "question", "instruction", "customer", "q"),
    "assistant": ("assistant", "ai", "bot", "answer", "response", "agent", "a"),
}
_ROLE_OF = {name: i + 1 for i, role in enumerate(ROLES) for name in SPEAKERS[role]}
_MARKER = re.compile(r"^\s*(?:[#*<\[|]+\s*)?([A-Za-z][\w.-]{0,24})\s*(?:[\]|*]*\s*[:>]+|[\]|*]+)\s*"
                     r"|^\s*#{2,}\s*([A-Za-z]+)\s*:?\s*$")
STATES, SIGNS = 2 * len(ROLES), 5 * 2 * 2 * 3


def read_line(line: str, after_blank: bool) -> tuple[int, str]:
    """The sign of a line and its text without the speaker marker.

    Only known speakers' markers are removed; another label stays in the text.
    """
    found = _MARKER.match(line)
    kind = _ROLE_OF.get((found[1] or found[2]).lower(), 4) if found else 0
    text = line[found.end():] if 0 < kind < 4 else line
    length = 0 if len(text) < 40 else 1 if len(text) < 200 else 2
    return ((kind * 2 + text.rstrip().endswith("?")) * 2 + after_blank) * 3 + length, text


def _lines(text: str | None) -> tuple[list[int], list[str], list[int]]:
    """Signs, texts and line numbers of the lines that are not blank."""
    signs, texts, numbers, blank = [], [], [], False
    for i, line in enumerate((text or "").split("\n")):
        if line.strip():
            sign, rest = read_line(line, blank)
            signs.append(sign)
            texts.append(rest)
            numbers.append(i)
        blank = not line.strip()
    return signs, texts, numbers


class SpeakerModel:
    """Log probabilities from counts: the first state, state to state, and state to sign."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(STATES, 1 + STATES + SIGNS) + 0.1
        self.first = np.log(counts[:, 0] / counts[:, 0].sum())
        moves, signs = counts[:, 1:1 + STATES], counts[:, 1 + STATES:]
        self.moves = np.log(moves / moves.sum(axis=1, keepdims=True))
        self.signs = np.log(signs / signs.sum(axis=1, keepdims=True))

    def states(self, signs: list[int]) -> list[int]:
        """The most likely states; of equal ones the first."""
        if not signs:
            return []
        score, back = self.first + self.signs[:, signs[0]], []
        for sign in signs[1:]:
            ways = score[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + self.signs[:, sign]
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def train(labelled: DataFrame) -> SpeakerModel:
    """Count a model from all rows of ``labelled(text, line_turns)``.

    ``line_turns`` holds, for every line, ``role`` and ``turn`` as a struct.  Rows where
    either column is null are left out, and so are lines whose role is not in ``ROLES``.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((STATES, 1 + STATES + SIGNS), np.int64)
        for frame in frames:
            for text, turns in zip(frame["text"], frame["line_turns"]):
                signs, _, numbers = _lines(text)
                before = turn = None
                for sign, i in zip(signs, numbers):
                    role, same = turns[i]["role"], turns[i]["turn"] == turn
                    state = 2 * ROLES.index(role) + same if role in ROLES else -1
                    if state >= 0:
                        total[state, 1 + STATES + sign] += 1
                        if before is None:
                            total[state, 0] += 1
                        elif before >= 0:
                            total[before, 1 + state] += 1
                    before, turn = state, turns[i]["turn"]
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total.ravel()[cells]})

    known = labelled.where("text IS NOT NULL AND line_turns IS NOT NULL").select("text", "line_turns")
    counts = np.zeros(STATES * (1 + STATES + SIGNS))
    for cell, n in known.mapInPandas(count, "cell int, n bigint").groupBy("cell").sum("n").collect():
        counts[cell] = n
    return SpeakerModel(counts)


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn between a role tag and an end tag."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel, text: str = "text") -> DataFrame:
    """``transcripts`` with ``roles``, ``line_roles`` and ``rendered``.

    ``roles`` has one entry per turn, ``line_roles`` one per line, null for blank
    lines.  A null or blank transcript has no turns and renders as an empty text.
    """
    new = {"roles": "array<string>", "line_roles": "array<string>", "rendered": "string"}
    rest = [c for c in transcripts.columns if c not in new]
    schema = transcripts.select(*rest, *[F.lit(None).cast(t).alias(c) for c, t in new.items()]).schema

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for body in frame[text]:
                signs, texts, numbers = _lines(body)
                turns: list[tuple[str, list[str]]] = []
                by_line: list[str | None] = [None] * ((body or "").count("\n") + 1)
                for state, part, i in zip(model.states(signs), texts, numbers):
                    role = by_line[i] = ROLES[state // 2]
                    if not turns or state % 2 == 0 or turns[-1][0] != role:
                        turns.append((role, []))
                    turns[-1][1].append(part)
                whole = [(role, "\n".join(parts).strip()) for role, parts in turns]
                found.append(([role for role, _ in whole], by_line, render(whole)))
            yield frame[rest].assign(**{c: [f[i] for f in found] for i, c in enumerate(new)})

    return transcripts.select(*rest).mapInPandas(parse, schema)
