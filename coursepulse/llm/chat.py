"""Chat formatting that is proved by reading it back.

A conversation becomes one text in which control strings mark each turn.  The
rendered text is parsed again by the format's grammar; a turn that does not come
back as it was gets its conflicting content escaped, until the parsed turns equal
the source.  Only assistant texts lie under the loss mask.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Anything but a bare control string, in a role (one line) and in a text.
_ROLE = r"[^<\n]*(?:<(?!\|im_(?:start|end)\|>)[^<\n]*)*"
_TEXT = r"[^<]*(?:<(?!\|im_(?:start|end)\|>)[^<]*)*"
_TURN = re.compile(f"{re.escape(START)}({_ROLE})\n({_TEXT}){re.escape(END)}\n")
_CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")


def escape(text: str) -> str:
    """Put one more backslash into each control string, so that none is left bare."""
    return _CONTROL.sub(r"<\1\\|\2|>", text)


def unescape(text: str) -> str:
    """Take one backslash out of each control string that has any."""
    return _ESCAPED.sub(r"<\1|\2|>", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Turns as (role, text, start, end of the written text), or None outside the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            return None
        turns.append((unescape_role(found[1]), unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def render(turns: list[tuple[str, str]]) -> str:
    """The formatted conversation, escaped only where reading it back needs that."""
    written = list(turns)
    for i, turn in enumerate(turns):
        for attempt in (turn, (turn[0], escape(turn[1])), (escape_role(turn[0]), escape(turn[1]))):
            written[i] = attempt
            read = parse(_one(*attempt))
            if read is not None and [t[:2] for t in read] == [turn]:
                break
    formatted = "".join(_one(*turn) for turn in written)
    if [t[:2] for t in parse(formatted) or []] != list(turns):
        raise ValueError("a conversation does not survive its own format")
    return formatted


def _one(role: str, text: str) -> str:
    return f"{START}{role}\n{text}{END}\n"


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its turns in order of ``turn`` as ``formatted``, and
    ``loss_spans``, the code point ranges of the assistant texts in it.

    Null roles and texts are empty.  Repeated rows are turns of their own; turns of
    one number follow each other by role, then text, nulls first.  A conversation is
    one value, so it must fit in a row.  Other columns are ignored.
    """
    @F.pandas_udf("formatted string, loss_spans array<struct<start:long,end:long>>")
    def formatted(conversations: pd.Series) -> pd.DataFrame:
        texts, masks = [], []
        for conversation in conversations:
            texts.append(render([(t["role"] or "", t["text"] or "") for t in conversation]))
            masks.append([{"start": start, "end": end}
                          for role, _, start, end in parse(texts[-1]) if role == "assistant"])
        return pd.DataFrame({"formatted": texts, "loss_spans": masks})

    return (turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", formatted("turns").alias("out")).select("conv_id", "out.*"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: number of turns, digests of all turns and of
    the text under the loss mask, and lengths in code points."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
                  " formatted_chars long")
    def digests(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, masks):
            turns = parse(text)
            said = "".join(f"{role}\n{content}\n" for role, content, *_ in turns)
            learned = "".join(unescape(text[m["start"]:m["end"]]) for m in mask)
            rows.append((len(turns), _sha256(said), len(learned), _sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                           "formatted_chars"])

    return formatted.select("conv_id", digests("formatted", "loss_spans").alias("out")).select(
        "conv_id", "out.*")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
