"""Chat templates for rendering turns as a single string, with escaping to prevent turn injection."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


class ChatTemplate(NamedTuple):
    """A chat format. `render` takes any list of turns, with `escape` applied to roles and texts.

    A template `is_stateless` if rendering a list always equals concatenating its individually
    rendered turns, so later turns can be rendered without the earlier ones.
    """

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[str], str] = str
    is_stateless: bool = False


# Opening and closing delimiters for each role in the instruction template.
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s>", "</s>"),
}
# For any other role, the first two delimiters enclose the role name and the third ends the text.
_OTHER_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

CONTROL_STRINGS = (
    *(delim.strip() for pair in _ROLE_DELIMITERS.values() for delim in pair),
    *_OTHER_ROLE_DELIMITERS,
)

_ESCAPE_PATTERN = re.compile(
    "|".join(
        f"{re.escape(token[0])}(?={re.escape(token[1:])})"
        for token in ("\\", *CONTROL_STRINGS)
    )
)
_TURN_PATTERN = re.compile(
    "|".join(
        [
            *(
                f"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}"
                for role, (a, b) in _ROLE_DELIMITERS.items()
            ),
            "{}(?P<role>.*?){}(?P<other>.*?){}".format(
                *map(re.escape, _OTHER_ROLE_DELIMITERS)
            ),
        ]
    ),
    re.DOTALL,
)


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def render_instructions(turns: Sequence[Turn]) -> str:
    """Render escaped turns, wrapping each in its role's delimiters."""
    role_prefix, role_suffix, turn_end = _OTHER_ROLE_DELIMITERS
    parts = []
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            role_prefix + role + role_suffix,
            turn_end,
        )
        parts += (opening, text, closing)
    return "".join(parts)


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse text formatted with the instruction template back into its original turns."""
    return [
        Turn(
            unescape(match["role"]) if match.lastgroup == "other" else match.lastgroup,
            unescape(match[match.lastgroup]),
        )
        for match in _TURN_PATTERN.finditer(formatted)
    ]


INSTRUCTION_TEMPLATE = ChatTemplate(render_instructions, escape, is_stateless=True)
