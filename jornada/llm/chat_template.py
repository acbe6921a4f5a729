"""A chat template that round-trips arbitrary message text losslessly."""

import re
from collections.abc import Iterator, Mapping
from types import MappingProxyType

# Opening and closing turn markers for each role.
DEFAULT_MARKERS = MappingProxyType(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
)
# Other roles are rendered by name using these fallback markers: role prefix, text prefix and text suffix.
DEFAULT_OTHER_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")


class ChatTemplate:
    """Delimits turns with control strings, and escapes those strings in message text to prevent turn injection.

    Escaping doubles each backslash and inserts one after the first character of each control string. Control
    strings must therefore be at least two characters long and contain no backslash.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = DEFAULT_MARKERS,
        other_markers: tuple[str, str, str] = DEFAULT_OTHER_MARKERS,
    ):
        controls = sorted(
            {
                *other_markers,
                *(control for pair in markers.values() for control in pair),
            }
        )
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        self._markers = dict(markers)
        self._other_markers = other_markers
        self._roles = {prefix: role for role, (prefix, _) in markers.items()}
        self._control = re.compile(f"({'|'.join(map(re.escape, controls))})")
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._needs_escape = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as a (prefix, escaped text, suffix) tuple."""
        role_prefix, text_prefix, text_suffix = self._other_markers
        prefix, suffix = self._markers.get(role) or (
            role_prefix + self.escape(role) + text_prefix,
            text_suffix,
        )
        return prefix, self.escape(text), suffix

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each rendered turn."""
        tokens = iter(self._control.split(formatted)[1:])
        for prefix in tokens:
            role = self._roles.get(prefix)
            if role is None:
                role = self.unescape(next(tokens))
                _text_prefix = next(tokens)
            text = next(tokens)
            _suffix = next(tokens)
            _separator = next(tokens)
            yield role, self.unescape(text)
