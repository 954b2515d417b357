"""Detect and redact credentials in text, matching all rules in a single pass over the bytes.

The rules are compiled into one deterministic finite automaton (DFA) that scans backwards to find
match starts. Each rule's own DFA runs only from those few positions, scanning forwards to the end
of the longest match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillwatch.llm.automaton import SEPARATOR, compile_patterns
from tillwatch.llm.texts import TextBatch, apply_text_udf


@dataclass(frozen=True)
class SecretRule:
    """A ``secret`` pattern preceded by an optional, non-sensitive ``context`` pattern.

    Matches are leftmost-longest and non-overlapping. A match whose secret has fewer than
    ``min_length`` characters is discarded, but still consumes its input.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus rules for other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    SecretRule(
        "bearer", context=r"Bearer\x20+", secret=r"[A-Za-z0-9+/_.=~-]+", min_length=24
    ),
    SecretRule(
        "service_token",
        r"(gh[oprsu]_|xox[abprs]-|[rs]k_live_)[A-Za-z0-9-]+",
        min_length=24,
    ),
)

_SECRETS_TYPE = (
    "array<struct<kind: string, start: long, end: long, secret_start: long>>"
)
_WHOLE, _CONTEXT = 1, 2


class _Match(NamedTuple):
    start: int
    rule: int
    secret_start: int
    end: int


class SecretScanner:
    """Compiles secret rules and applies them to Arrow arrays of UTF-8 text."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = tuple(rules)
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._starts = compile_patterns(patterns, anchored=False, backwards=True)
        self._extents = [
            compile_patterns([p, rule.context]) for p, rule in zip(patterns, rules)
        ]

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the secrets found in each text, with offsets in code points."""
        secrets: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, text, matches in self._matches_by_text(texts):
            byte_offsets = sorted(
                {0, *(p for m in matches for p in (m.start, m.secret_start, m.end))}
            )
            char_offsets = {0: 0}
            for prev, pos in pairwise(byte_offsets):
                char_offsets[pos] = char_offsets[prev] + len(
                    text[prev:pos].decode(errors="ignore")
                )
            secrets[row] = [
                (
                    self._rules[m.rule].kind,
                    char_offsets[m.start],
                    char_offsets[m.end],
                    char_offsets[m.secret_start],
                )
                for m in matches
            ]
        fields = [(name, pa.int64()) for name in ("start", "end", "secret_start")]
        return pa.array(secrets, pa.list_(pa.struct([("kind", pa.string()), *fields])))

    def redact(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Replace each merged secret span with ``placeholder``. Texts with no secrets yield null."""
        redacted: list[str | None] = [None] * len(texts)
        for row, text, matches in self._matches_by_text(texts):
            parts, redacted_end = [], 0
            for start, end in sorted(
                (match.secret_start, match.end) for match in matches
            ):
                if start >= redacted_end:
                    parts.append(text[redacted_end:start])
                redacted_end = max(redacted_end, end)
            parts.append(text[redacted_end:])
            redacted[row] = placeholder.join(
                part.decode(errors="ignore") for part in parts
            )
        return pa.array(redacted, pa.string())

    def _matches_by_text(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, bytes, list[_Match]]]:
        batch = TextBatch(texts)
        delimited = np.frombuffer(batch.raw, np.uint8).copy()
        delimited[batch.offsets[1:] - 1] = SEPARATOR
        data = delimited.tobytes()
        reverse_offsets, rule_masks = self._starts.scan(data[::-1])
        starts = len(data) - 1 - reverse_offsets[::-1]
        rule_masks = rule_masks[::-1]

        matches_by_row = defaultdict(list)
        for rule_index in range(len(self._rules)):
            rule_starts = starts[(rule_masks >> rule_index & 1) == 1]
            for start, secret_start, end in self._leftmost(
                data, rule_index, rule_starts
            ):
                row = int(np.searchsorted(batch.offsets, start, "right")) - 1
                base = int(batch.offsets[row])
                matches_by_row[row].append(
                    _Match(start - base, rule_index, secret_start - base, end - base)
                )
        for row, matches in matches_by_row.items():
            yield row, data[batch.offsets[row] : batch.offsets[row + 1] - 1], sorted(
                matches
            )

    def _leftmost(
        self, data: bytes, rule_index: int, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        end = 0
        while (next_index := np.searchsorted(starts, end)) < len(starts):
            start = secret_start = context_end = int(starts[next_index])
            for pos, match_flags in self._extents[rule_index].ends(data, start):
                if match_flags & _WHOLE:
                    secret_start, end = context_end, pos
                if match_flags & _CONTEXT:
                    context_end = pos
            if (
                len(data[secret_start:end].decode(errors="ignore"))
                >= self._rules[rule_index].min_length
            ):
                yield start, secret_start, end


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start``, ``end`` and ``secret_start``.

    Offsets are in code points and ``end`` is exclusive. Matches are sorted by start, then by rule
    order, and matches from different rules may overlap. Null or empty text has no matches.
    """
    return docs.withColumn(
        "secrets", apply_text_udf(SecretScanner(rules).find, text_column, _SECRETS_TYPE)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    placeholder: str = "[SECRET]",
    text_column: str = "text",
) -> DataFrame:
    """Redact the secrets in each text, preserving their context, and add a ``redacted`` flag.

    Overlapping secrets share one placeholder. Texts without secrets, including nulls, are unchanged.
    """
    scanner = SecretScanner(rules)
    redacted_text = apply_text_udf(
        lambda texts: scanner.redact(texts, placeholder), text_column, "string"
    )
    return docs.withColumns(
        {
            text_column: coalesce(redacted_text, col(text_column)),
            "redacted": redacted_text.isNotNull(),
        }
    )
