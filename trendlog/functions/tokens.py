"""Column expressions that split text into token arrays.

Three tokenizers are kept because the word-count jobs and the trending job
disagree on what separates words, and their counts must stay comparable to
what each job produced:

* ``delimiter_tokens``: maximal runs of characters other than space, tab,
  LF, CR and form feed (the batch word count). Never yields an empty token.
* ``space_tokens``: split at every single space, trailing empty pieces
  dropped (the interactive word count).
* ``whitespace_tokens``: split at runs of space, tab, LF, vertical tab, form
  feed and CR, trailing empty pieces dropped (the trending job).

All three are plain JVM expressions, so they stay inside whole-stage codegen
and run where the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a token in the batch word count: space, tab, LF, CR, FF.
DELIMITER_CLASS = r"[^ \t\n\r\f]+"
# Whitespace of the trending job: space, tab, LF, vertical tab, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delimiter_tokens(text: Column | str) -> Column:
    """Array of the maximal non-delimiter runs of ``text``, left to right."""
    return F.regexp_extract_all(_col(text), F.lit(DELIMITER_CLASS), 0)


def _split_dropping_trailing(text: Column, separator: str, trailing: str) -> Column:
    # A split that keeps leading and inner empty pieces but drops trailing
    # ones: strip the trailing separators first, then split the rest.  An
    # empty line is one empty piece; a line of only separators is none.
    stripped = F.regexp_replace(text, trailing + r"\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def space_tokens(text: Column | str) -> Column:
    """Pieces of ``text`` between single spaces, trailing empties dropped."""
    return _split_dropping_trailing(_col(text), " ", " +")


def whitespace_tokens(text: Column | str) -> Column:
    """Pieces of ``text`` between whitespace runs, trailing empties dropped."""
    return _split_dropping_trailing(_col(text), WHITESPACE_RUN, WHITESPACE_RUN)


TOKENIZERS = {
    "delimiters": delimiter_tokens,
    "space": space_tokens,
    "whitespace": whitespace_tokens,
}


def tokenizer(name: str):
    """Look up a tokenizer by name: ``delimiters``, ``space`` or ``whitespace``."""
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; expected one of {sorted(TOKENIZERS)}") from None


def hashtags(text: Column | str) -> Column:
    """Whitespace tokens of ``text`` that start with '#', unchanged."""
    return F.filter(whitespace_tokens(text), lambda t: t.startswith("#"))
