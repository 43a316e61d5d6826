"""Trie-based regular expressions that match many words in a single pass over a text."""

import os.path
import re
from collections.abc import Collection
from itertools import groupby

_PREFILTER_LENGTH = 3


def build_word_pattern(words: Collection[str]) -> str:
    """Build a regex that matches at the start of any of the non-empty words, including overlaps.

    Group 1 captures the longest word starting at that position. A cheap lookahead on the first few
    characters rejects most positions early.
    """
    if not words:
        return "(?!)()"
    prefix_len = min(_PREFILTER_LENGTH, *map(len, words))
    prefilter = "".join(
        _covering_char_class({word[i] for word in words}) for i in range(prefix_len)
    )
    return f"(?={prefilter})(?=({_build_trie_pattern(words)}))"


def _covering_char_class(characters: set[str]) -> str:
    """Build a character class that matches a superset of ``characters``.

    Characters outside Latin-1 are collapsed into a range, since Java would test them one by one.
    """
    latin1 = "".join(sorted(c for c in characters if ord(c) < 256))
    non_latin1 = characters - set(latin1)
    char_range = f"{min(non_latin1)}-{max(non_latin1)}" if non_latin1 else ""
    return f"[{re.escape(latin1)}{char_range}]"


def _build_trie_pattern(words: Collection[str]) -> str:
    """Build a nested alternation of the words, with common prefixes factored out."""
    branches = []
    for _, group in groupby(sorted(filter(None, words)), key=lambda word: word[0]):
        group_words = list(group)
        prefix = os.path.commonprefix(group_words)
        branches.append(
            re.escape(prefix)
            + _build_trie_pattern([word[len(prefix) :] for word in group_words])
        )
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}"
