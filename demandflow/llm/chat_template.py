"""Chat template that delimits each turn with control strings and escapes text to prevent delimiter injection.

    <<SYS>>be brief<</SYS>>[INST]hello[/INST]<s>hi</s>[ROLE]tool[SAYS]42[/ROLE]

A control string in the text is escaped by replacing its first character with an HTML entity. An ampersand that
would otherwise be parsed as the start of such an entity is escaped too. All other text is unchanged.
"""

import re

ASSISTANT = "assistant"

# Opening and closing delimiters for standard roles. Other roles wrap their name and text in the fallback delimiters.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
FALLBACK_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = (
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    *FALLBACK_DELIMITERS,
)

_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ENTITY_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))
_ESCAPE_PATTERN = re.compile(
    f"(?={_CONTROL_PATTERN.pattern}|{_ENTITY_PATTERN.pattern})."
)


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no control strings."""
    return _ESCAPE_PATTERN.sub(lambda match: _CHAR_TO_ENTITY[match[0]], text)


def unescape(text: str) -> str:
    """Reverse :func:`escape` to recover the original text."""
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def format_turn_parts(role: str, text: str) -> list[str]:
    """Format a turn as control strings (even indices) and escaped text (odd indices), with ``text`` at index -2."""
    if role in ROLE_DELIMITERS:
        opening, closing = ROLE_DELIMITERS[role]
        return [opening, escape(text), closing]
    opening, separator, closing = FALLBACK_DELIMITERS
    return [opening, escape(role), separator, escape(text), closing]


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` turns."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns = []
    custom_role = ""
    for delimiter, text in zip(parts[1::2], map(unescape, parts[2::2])):
        if delimiter == FALLBACK_DELIMITERS[0]:
            custom_role = text
        elif delimiter == FALLBACK_DELIMITERS[1] or delimiter in _ROLE_BY_DELIMITER:
            turns.append((_ROLE_BY_DELIMITER.get(delimiter, custom_role), text))
    return turns
