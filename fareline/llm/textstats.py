"""Word and character statistics of one text, shared by the quality operators.

Words are runs of anything but ASCII white space; a missing text counts as empty.
"""

from __future__ import annotations

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
UPPER_CASE = bytes(range(65, 91))


def repeated_window_words(words: list, size: int = 3) -> int:
    """How many words lie in a ``size``-word window that occurs at least twice in ``words``."""
    windows = list(zip(*(words[k:] for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for window in windows:
        (twice if window in seen else seen).add(window)
    covered = bytearray(len(words))
    for start, window in enumerate(windows):
        if window in twice:
            covered[start : start + size] = b"\x01" * size
    return covered.count(1)


def repeated_lines(raw: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def rule_counts(text: str | None) -> tuple[int, int, int, int, int, int, int]:
    """``(words, word characters, symbols, repeated lines, repeated-window words, capitals, distinct words)``."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, WHITE_SPACE))
    return (
        len(words),
        len(text) - spaces,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        repeated_lines(raw),
        repeated_window_words(words),
        len(raw) - len(raw.translate(None, UPPER_CASE)),
        len(set(words)),
    )
