"""Licence detection: find notice phrases and SPDX identifier tags in a single Aho-Corasick pass over each text."""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from creditloom.functions.sql import with_sql_columns
from creditloom.llm.batches import map_text_bytes
from creditloom.llm.frames import utf8_bytes, select_with_passthrough, restore
from creditloom.llm.licence_expressions import evaluate_restriction, parse_expression

UNKNOWN = "unknown"
SPDX_TAG_PHRASE = "spdx license identifier"
TAG_SEPARATOR_PATTERN = re.compile(r"[\"']?[ \t]*[:=][ \t]*[\"']?")

# Maps each licence notice phrase, normalised to lowercase words, to its label.
NOTICE_LABELS = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "free documentation license": "gfdl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "free and unencumbered software released into the public domain": "unlicense",
}

# Restriction score per label, from 0 (unrestricted) to 1 (no reuse permitted). SPDX identifiers map to labels
# by longest prefix match on their hyphen-separated parts.
RESTRICTION_SCORES = {
    "0bsd": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    UNKNOWN: 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "reserved": 1.0,
}

# Lowercases A-Z and replaces every non-alphanumeric ASCII byte with a space.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 32
    for byte in range(256)
).lower()
SCAN_RESULT_SCHEMA = """struct<n_words long, notices array<struct<word long, n_words int, phrase string, label string,
    restriction double>>, tags array<struct<word long, expression string, labels array<string>, restriction double>>>"""


@dataclass(frozen=True)
class LicencePolicy:
    """The notice phrases to match and the restriction score of each label."""

    notices: Mapping[str, str] = field(default_factory=NOTICE_LABELS.copy)
    restrictions: Mapping[str, float] = field(default_factory=RESTRICTION_SCORES.copy)

    def label_of(self, identifier: str) -> str:
        """Return the label for a lowercase SPDX licence identifier."""
        matching_labels = [
            label
            for label in self.restrictions
            if f"{identifier.rstrip('+')}-".startswith(f"{label}-")
        ]
        return max(matching_labels, key=len, default=UNKNOWN)

    def restriction_of(self, identifier: str) -> float:
        """Return the restriction score for an identifier or label."""
        return self.restrictions.get(self.label_of(identifier), 1.0)


class PhraseMatch(NamedTuple):
    """A matched phrase, spanning word offsets ``first`` (inclusive) to ``stop`` (exclusive)."""

    first: int
    stop: int
    phrase: str


def scan_licences(
    documents: DataFrame, text_column: str = "text", policy: LicencePolicy | None = None
) -> DataFrame:
    """Add ``n_words``, ``notices``, ``tags``, their sorted ``labels``, and ``score``, the maximum restriction.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. ``notices`` lists every
    phrase match with its zero-based word offset. A match nested in a longer phrase or in a tag's expression
    keeps its label but has a null restriction, so that "MIT OR CC-BY-NC-4.0" scores as MIT. A tag with a
    malformed expression is labelled unknown. Text with no matches, including null or empty text, scores 0:
    this means no restriction was stated, not that permission was given. Rows are scanned independently with
    no shuffle, so duplicate rows and nulls in other columns do not affect the result.
    """
    policy = policy or LicencePolicy()
    automaton = ahocorasick.Automaton()
    for phrase in (*policy.notices, SPDX_TAG_PHRASE):
        words = phrase.encode().translate(WORD_TRANSLATION_TABLE).split()
        automaton.add_word(_join_with_padding(words), (phrase, len(words)))
    automaton.make_automaton()

    scan_col = map_text_bytes(
        partial(_scan_text, automaton=automaton, policy=policy),
        SCAN_RESULT_SCHEMA,
        utf8_bytes(text_column),
    )
    output_exprs = {
        "n_words": "scan.n_words",
        "notices": "scan.notices",
        "tags": "scan.tags",
        "labels": "sort_array(array_union(scan.notices.label, flatten(scan.tags.labels)))",
        "score": "coalesce(array_max(concat(scan.notices.restriction, scan.tags.restriction)), 0D)",
    }
    return restore(
        with_sql_columns(
            select_with_passthrough(documents, scan=scan_col), output_exprs
        ),
        documents,
        *output_exprs,
    )


def _join_with_padding(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Each byte decodes to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(
    content: bytes, automaton: ahocorasick.Automaton, policy: LicencePolicy
) -> tuple[int, list, list]:
    normalised = content.translate(WORD_TRANSLATION_TABLE)
    words = normalised.split()
    padded_text = _join_with_padding(words)
    matches = []
    prev_end = 0
    n_spaces = 0
    for match_end, (phrase, n_words) in automaton.iter(padded_text):
        n_spaces = n_spaces + padded_text.count(" ", prev_end, match_end)
        prev_end = match_end
        matches.append(PhraseMatch(n_spaces - n_words, n_spaces, phrase))

    if any(match.phrase == SPDX_TAG_PHRASE for match in matches):
        is_space = np.frombuffer(normalised + b" ", np.uint8) == 32
        word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        text = content.lower().decode("latin-1")

    notices, tags, covered_end = [], [], 0
    for match in sorted(matches, key=lambda match: (match.first, -match.stop)):
        if match.phrase != SPDX_TAG_PHRASE:
            label = policy.notices[match.phrase]
            restriction = (
                policy.restriction_of(label) if match.stop > covered_end else None
            )
            notices.append(
                (
                    match.first,
                    match.stop - match.first,
                    match.phrase,
                    label,
                    restriction,
                )
            )
            covered_end = max(covered_end, match.stop)
        elif separator := TAG_SEPARATOR_PATTERN.match(text, word_ends[match.stop - 1]):
            tag, tag_end = _parse_spdx_tag(text, separator.end(), policy)
            tags.append((match.first, *tag))
            covered_end = max(covered_end, np.searchsorted(word_ends, tag_end, "right"))
    return len(words), notices, tags


def _parse_spdx_tag(text: str, start: int, policy: LicencePolicy) -> tuple[tuple, int]:
    """Return the tag's (expression, labels, restriction) tuple and its end offset."""
    expression = parse_expression(text, start)
    if expression is None:
        return (None, [UNKNOWN], policy.restriction_of(UNKNOWN)), start
    labels = [policy.label_of(identifier) for identifier in expression.licences]
    return (
        text[start : expression.end],
        labels,
        evaluate_restriction(expression.postfix, policy.restriction_of),
    ), expression.end
