"""Terms of a text: runs of letters and digits, where everything beyond ASCII counts as a letter."""

from __future__ import annotations

#: Every ASCII byte that is no letter or digit becomes a space, and A-Z become small; other bytes stay.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The UTF-8 terms of a whole text in their order, none for null."""
    return text.encode().translate(FOLDED).split() if text else []
