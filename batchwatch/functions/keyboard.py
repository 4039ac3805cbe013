"""Keyboard neighbours used to inject realistic typos."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case QWERTY letters and the keys next to them (left, right, above,
# below), in keyboard order.  A typo replaces a letter with one of these.
KEYBOARD_NEIGHBOURS: dict[str, tuple[str, ...]] = {
    "q": ("w", "a"),
    "w": ("q", "e", "s"),
    "e": ("w", "r", "d"),
    "r": ("e", "t", "f"),
    "t": ("r", "y", "g"),
    "y": ("t", "u", "h"),
    "u": ("y", "i", "j"),
    "i": ("u", "o", "k"),
    "o": ("i", "p", "l"),
    "p": ("o", "l"),
    "a": ("q", "s", "z"),
    "s": ("a", "d", "x", "w"),
    "d": ("s", "f", "c", "e"),
    "f": ("d", "g", "v", "r"),
    "g": ("f", "h", "b", "t"),
    "h": ("g", "j", "n", "y"),
    "j": ("h", "k", "m", "u"),
    "k": ("j", "l", "i"),
    "l": ("k", "o", "p"),
    "z": ("a", "x"),
    "x": ("z", "c", "s"),
    "c": ("x", "v", "d"),
    "v": ("c", "b", "f"),
    "b": ("v", "n", "g"),
    "n": ("b", "m", "h"),
    "m": ("n", "j"),
}


def neighbour_map() -> Column:
    """The neighbour table as a map literal from letter to array of letters."""
    entries = []
    for letter, near in KEYBOARD_NEIGHBOURS.items():
        entries += [F.lit(letter), F.array(*[F.lit(n) for n in near])]
    return F.create_map(*entries)
