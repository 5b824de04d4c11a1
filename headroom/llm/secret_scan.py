"""Column functions that detect and redact secrets without a shuffle.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is then matched only
at the start of its keyword hits, and matches are validated by length and checksum.
"""

import re
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from headroom.llm.secret_rules import RULES, SecretRule
from headroom.llm.texts import map_texts

PLACEHOLDER = "[REDACTED]"

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
# Lowercase letters and map hex digits to 0, so that any hex string can be matched as a keyword.
_NORMALIZATION_TABLE = re.sub(b"[0-9a-f]", b"0", bytes(range(256)).lower())


def find_secrets(
    text: Column | str, rules: Sequence[SecretRule] = RULES, whole_matches: bool = False
) -> Column:
    """Return all secrets in the text as an array of ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. Spans are sorted by start, then by rule order. Spans from the same
    rule are leftmost and non-overlapping; spans from different rules may overlap. Null text yields
    an empty array. By default a span covers only the secret. With ``whole_matches`` it covers the
    full regex match, such as an assignment starting at the matched name.
    """
    scanner = SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = [scanner.spans(value, whole_matches) for value in texts.to_pylist()]
        return pa.array(spans, pa.list_(_SPAN))

    return map_texts(
        text, scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
    )


def redact_secrets(
    text: Column | str,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> Column:
    """Replace each secret, or group of overlapping secrets, with ``placeholder``.

    Nulls are preserved.
    """
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redact(value, placeholder) for value in texts.to_pylist()]
        )

    return when(isnotnull(text), map_texts(text, redact_batch, "string"))


class SecretScanner:
    """Scans text using an Aho-Corasick automaton and the compiled regexes of a rule set."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = tuple(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            for keyword in map(_normalize_text, rule.keywords):
                _, rule_ids = self._automaton.get(keyword, (0, set()))
                self._automaton.add_word(keyword, (len(keyword), rule_ids | {rule_id}))
        self._automaton.make_automaton()

    def spans(
        self, text: str, whole_matches: bool = False
    ) -> list[tuple[str, int, int]]:
        hits = sorted(
            (last_index + 1 - length, rule_id)
            for last_index, (length, rule_ids) in self._automaton.iter(
                _normalize_text(text)
            )
            for rule_id in rule_ids
        )
        # A rule resumes scanning after its previous match, even if that match failed validation.
        matches, cursors = [], [0] * len(self._rules)
        for start, rule_id in hits:
            if start >= cursors[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                rule, cursors[rule_id] = self._rules[rule_id], match.end()
                if len(match[rule.group]) >= rule.min_length and rule.is_valid(
                    match[rule.group]
                ):
                    group = 0 if whole_matches else rule.group
                    matches.append((match.start(group), rule_id, match.end(group)))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    def redact(self, text: str, placeholder: str) -> str:
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _normalize_text(text: str) -> str:
    """Normalize text for keyword matching, producing one ASCII character per code point."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()
