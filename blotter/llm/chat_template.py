"""The chat template: role markers for turns, and escaping of control tokens inside their text.

    [SYS]system text[/SYS][INST]user text[/INST]<s>assistant text</s>[ROLE]tool[/ROLE]any other role's text</s>

A control token in a text is escaped by inserting a backslash after its first character. Tokens that already have
backslashes there get one more, which keeps escaping reversible. All other text is left unchanged.
"""

import re
from collections.abc import Iterator

MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

_ANGLE_REST = "/?s>"
_SQUARE_REST = r"/?(?:SYS|INST|ROLE)\]"
_CONTROL_TOKEN_PATTERN = re.compile(rf"(<{_ANGLE_REST}|\[{_SQUARE_REST})")
_ESCAPE_PATTERN = re.compile(rf"<(?=\\*+{_ANGLE_REST})|\[(?=\\*+{_SQUARE_REST})")
_UNESCAPE_PATTERN = re.compile(rf"<\\(?=\\*+{_ANGLE_REST})|\[\\(?=\\*+{_SQUARE_REST})")
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(lambda match: match[0][0], text)


def get_role_markers(role: str) -> tuple[str, str]:
    """Return the opening and closing markers that wrap a turn's escaped text."""
    return MARKERS.get(role) or (f"[ROLE]{escape(role)}[/ROLE]", "</s>")


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    parts = _CONTROL_TOKEN_PATTERN.split(formatted)
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[marker], unescape(after)
        elif marker == "[/ROLE]":
            yield unescape(before), unescape(after)
