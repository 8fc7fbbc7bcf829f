"""Chat templates for rendering and parsing conversation turns."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class Template:
    """A chat template with reversible escaping that prevents text from injecting turn markers.

    ``markers`` maps each standard role to its opening and closing marker. Any other role is written
    by name, with the three ``named`` markers before the name, before the text and after the text.
    Characters that could be parsed as markup are escaped as numeric references, like ``&#60;``.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]],
        named: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]"),
    ) -> None:
        self._markers, self._named = dict(markers), named
        self._roles = {pair: role for role, pair in self._markers.items()}
        all_markers = {
            *named,
            *(marker for pair in markers.values() for marker in pair),
        }
        openers = {named[0], *(opener for opener, _ in markers.values())}
        if len(openers) <= len(markers) or any(
            re.match(r"[&#;\d]|\Z", m) for m in all_markers
        ):
            raise ValueError(
                "roles need openers of their own, and no marker may begin an escape"
            )
        marker_regex = "|".join(
            map(re.escape, sorted(all_markers, key=lambda m: (-len(m), m)))
        )
        self._guarded = sorted({"&", *"".join(all_markers)})
        escape_regex = "&#({});".format(
            "|".join(str(ord(char)) for char in self._guarded)
        )
        self._control = re.compile(f"({marker_regex})")
        self._escape = re.compile(escape_regex)
        self._conflict = re.compile(f"(?={marker_regex}|{escape_regex}).", re.DOTALL)

    def render(self, turn: Turn) -> tuple[str, str, str]:
        """Return a turn's opening, body and closing, using the least escaping that round-trips."""
        for role, body in zip(self._spellings(turn.role), self._spellings(turn.text)):
            prefix, separator, suffix = self._named
            opening, closing = self._markers.get(
                turn.role, (prefix + role + separator, suffix)
            )
            if self.parse(opening + body + closing) == [turn]:
                return opening, body, closing
        raise ValueError(f"the markers of role {turn.role!r} run into each other")

    def parse(self, formatted: str) -> list[Turn] | None:
        """Parse formatted text into turns, or return None if it does not match the template."""
        unparsed, *tokens = self._control.split(formatted)
        markers, texts = tokens[::2], tokens[1::2]
        turns, pos = [], 0
        while pos < len(markers) and not unparsed:
            if tuple(markers[pos : pos + 3]) == self._named:
                role, pos = self.unescape(texts[pos]), pos + 1
            elif (role := self._roles.get(tuple(markers[pos : pos + 2]))) is None:
                return None
            turns.append(Turn(role, self.unescape(texts[pos])))
            unparsed, pos = texts[pos + 1], pos + 2
        return None if unparsed else turns

    def unescape(self, body: str) -> str:
        """Decode the escape sequences in a turn's body."""
        return self._escape.sub(lambda match: chr(int(match[1])), body)

    def _spellings(self, text: str) -> Iterator[str]:
        """Yield the text with increasingly strict escaping.

        First escape nothing, then the first character of each marker or escape sequence, and
        finally every reserved character.
        """
        yield text
        yield self._conflict.sub(lambda match: f"&#{ord(match[0])};", text)
        yield text.translate({ord(char): f"&#{ord(char)};" for char in self._guarded})


INSTRUCT = Template(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
)
