"""A chat template whose output can be parsed back losslessly."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_START, _END = "<|im_start|>", "<|im_end|>\n"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render each turn in ChatML style: start token, role, newline, text and end token."""
    return "".join(
        f"{_START}{_escape_role(role)}\n{escape(text)}{_END}" for role, text in turns
    )


def parse_marked_turns(formatted: str) -> list[Turn]:
    """Parse the output of :func:`marked_turns` back into turns."""
    bodies = (turn.removesuffix(_END) for turn in formatted.split(_START)[1:])
    return [Turn(*map(unescape, body.split("\n", 1))) for body in bodies]


def escape(text: str) -> str:
    """Escape backslashes and ``<|`` to prevent special token injection."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Restore an escaped text or role to its original value."""
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")
