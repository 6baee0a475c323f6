"""Column expressions for splitting lines into fields and tokens.

Three field-splitting dialects are supported, named by how they treat empty
fields (for the input ``a,,b,,``):

* ``keep``          -> ``a``, ``""``, ``b``, ``""``, ``""``
* ``drop_trailing`` -> ``a``, ``""``, ``b``   (the classic ``String.split`` rule)
* ``drop_all``      -> ``a``, ``b``

All expressions are built from Spark built-ins, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTIES = ("keep", "drop_trailing", "drop_all")

# The whitespace characters that separate raw tokens: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    if not sep:
        raise ValueError("separator must not be empty")
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_regex(text: Column | str, pattern: str, empties: str = "keep") -> Column:
    """Split ``text`` at every match of the regular expression ``pattern``.

    ``empties`` picks the dialect (see the module docstring). With
    ``drop_trailing`` an empty string still gives one empty field, and a string
    made only of separators gives none, as ``String.split`` does.
    """
    if empties not in EMPTIES:
        raise ValueError(f"empties must be one of {EMPTIES}, got {empties!r}")
    text = _col(text)
    if empties == "keep":
        return F.split(text, pattern, -1)
    if empties == "drop_all":
        return F.array_remove(F.split(text, pattern, -1), "")
    stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def split_fields(text: Column | str, sep: str = ",", empties: str = "keep") -> Column:
    """Split ``text`` at every occurrence of the literal separator ``sep``."""
    return split_regex(text, _quote(sep), empties)


def whitespace_tokens(text: Column | str) -> Column:
    """Raw tokens: the pieces between single whitespace characters.

    Empty pieces between adjacent separators or before a leading separator are
    kept; trailing empty pieces are dropped, so a blank line gives an empty list
    and an empty line a list holding one empty string. No case change.
    """
    return split_regex(text, WHITESPACE_CLASS, "drop_trailing")


def space_tokens(text: Column | str) -> Column:
    """Tokens split on the space character only, empty pieces dropped."""
    return split_regex(text, " ", "drop_all")


def clean_token(token: Column) -> Column:
    """Delete every character outside ASCII letters, digits and underscore."""
    return F.regexp_replace(token, "[^A-Za-z0-9_]", "")


def clean_tokens(tokens: Column | str) -> Column:
    """Apply :func:`clean_token` to each element, keeping emptied tokens in place."""
    return F.transform(_col(tokens), clean_token)


def tokenize(text: Column | str, mode: str = "whitespace") -> Column:
    """Tokens of a line: ``whitespace`` (raw) or ``space`` (space-only, empties dropped)."""
    if mode == "whitespace":
        return whitespace_tokens(text)
    if mode == "space":
        return space_tokens(text)
    raise ValueError(f"mode must be 'whitespace' or 'space', got {mode!r}")
