"""Detect passwords, keys and tokens in documents.

Regex rules match common formats. Any long run of key characters is also a candidate, and a
character-level network scores each candidate together with its surrounding context.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, inline, length, lit, struct, xxhash64

from plotseek.llm.char_network import Classifier, Snippet
from plotseek.llm.frames import Columns, map_texts, with_struct_fields
from plotseek.operators.scaling import top_per_group

CONTEXT_CHARACTERS = 24
LEARNED_KIND = "learned"


@dataclass(frozen=True)
class Rule:
    """Detection rule using leftmost non-overlapping matches of ``pattern``.

    The capture group holds the secret value. ``hint`` is a cheap prefilter that rules out most
    texts; it must match every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str


_KEYWORD = r"(?i:password|passwd|secret|token|api_?key)"
_KEY_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
RULES = (
    Rule(
        "assign",
        rf"""{_KEYWORD}["']? *[:=] *["']?({_KEY_CHAR_PATTERN}+)""",
        12,
        _KEYWORD,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 18, r"AKIA"),
    Rule("hex", r"([0-9a-f]{16,})", 16, r"[0-9a-f]{16}"),
)
_LONG_TOKEN_RULE = Rule(
    LEARNED_KIND, rf"({_KEY_CHAR_PATTERN}{{16,}})", 16, rf"{_KEY_CHAR_PATTERN}{{16}}"
)
# Match plain words, numbers, and identifiers or paths composed of them.
_PLAIN_SEGMENT_PATTERN = r"(?:[A-Z]?[a-z]++[0-9]{0,4}+|[A-Z]++|[0-9]++)"
_NON_SECRET_PATTERN = rf"^[+/_.=-]*+(?:{_PLAIN_SEGMENT_PATTERN}(?:[+/_.=-]++|$))*+$"


def scan_secrets(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """Add a ``secrets`` column of spans detected in ``docs.text``, ordered by start, then rule.

    Each span has a ``kind``, zero-based code point offsets ``start``, ``value_start`` and ``end``
    (exclusive), and the model's ``probability``. An assignment span starts at its keyword. Matches
    of ``RULES`` are always reported, regardless of score. Other candidates the model accepts are
    reported as kind ``learned``, unless a rule's span covers them. Without a model, only the rules
    apply.

    Null and empty texts have no spans, and long texts and values are not truncated. Rows are
    scanned independently, so ids may be null or duplicated. Empty input produces empty output.
    """
    span_type = "struct<kind: string, start: int, value_start: int, end: int, probability: double>"
    scan_result = map_texts(
        partial(_scan_batch, model), f"secrets array<{span_type}>", col("text")
    )
    return with_struct_fields(docs, scan_result)


def label_findings(docs: DataFrame) -> DataFrame:
    """Generate weak labels (before, value, after, is_secret) for use without reviewed findings.

    Assigned values and access keys are labelled as secrets. Other candidates that are plain words,
    numbers or identifiers are labelled as non-secrets. Ambiguous ones are left to the model.
    """
    schema = "found array<struct<kind: string, before: string, value: string, after: string>>"
    candidates = docs.select(
        inline(map_texts(_list_candidates, schema, col("text"))["found"])
    )
    is_secret = col("kind").isin("assign", "access")
    unambiguous = candidates.filter(
        is_secret != col("value").rlike(_NON_SECRET_PATTERN)
    )
    return unambiguous.select("before", "value", "after", is_secret.alias("is_secret"))


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.99,
    max_per_class: int = 4_000,
    max_length: int = 1_000,
    seed: int = 0,
) -> Classifier | None:
    """Train a classifier on ``findings`` (before, value, after, is_secret) for a target ``recall``.

    Samples the ``max_per_class`` distinct values with the lowest hashes in each class, from
    findings of at most ``max_length`` characters. Values are deduplicated to prevent leakage
    between training and calibration. Rows with a null value or label are dropped, and null context
    is treated as empty. Returns None if either class has fewer than two values.
    """
    examples = findings.select("before", "value", "after", "is_secret").fillna(
        "", ["before", "after"]
    )
    eligible = examples.filter(length(concat("before", "value", "after")) <= max_length)
    context = F.min(struct("before", "after")).alias("context")
    distinct_values = eligible.dropna().groupBy("is_secret", "value").agg(context)
    sort_keys = [xxhash64(lit(seed), "value"), "value"]
    sample = top_per_group(
        distinct_values, ["is_secret"], sort_keys, max_per_class
    ).collect()
    snippets_by_label: dict[bool, list[Snippet]] = {True: [], False: []}
    for row in sorted(sample, key=lambda row: row.rank):
        snippets_by_label[row.is_secret].append(
            (row.context.before, row.value, row.context.after)
        )
    if min(map(len, snippets_by_label.values())) < 2:
        return None
    return Classifier.fit(
        snippets_by_label[True], snippets_by_label[False], recall, seed
    )


def _iter_candidates(texts: list[bytes]) -> Iterator[tuple[int, dict, Snippet]]:
    """Yield (row index, span, snippet) for every candidate, in the order spans are reported."""
    rules = (*RULES, _LONG_TOKEN_RULE)
    text_array = pa.array(texts, pa.large_binary())
    hint_masks = [
        pc.match_substring_regex(text_array, rule.hint).to_pylist() for rule in rules
    ]
    for row, hint_matches in enumerate(zip(*hint_masks)):
        if not any(hint_matches):
            continue
        text = texts[row].decode(errors="replace")
        covered, spans = bytearray(len(text)), []
        for rule in (rule for rule, has_hint in zip(rules, hint_matches) if has_hint):
            for match in re.finditer(rule.pattern, text, re.ASCII):
                start, end = match.span()
                is_redundant = rule is _LONG_TOKEN_RULE and 0 not in covered[start:end]
                if len(match[1]) >= rule.min_length and not is_redundant:
                    covered[start:end] = b"\1" * (end - start)
                    spans.append((rule.kind, start, match.start(1), end))
        for kind, start, value_start, end in sorted(spans, key=lambda span: span[1]):
            before = text[max(0, value_start - CONTEXT_CHARACTERS) : value_start]
            span = {
                "kind": kind,
                "start": start,
                "value_start": value_start,
                "end": end,
            }
            yield row, span, (
                before,
                text[value_start:end],
                text[end : end + CONTEXT_CHARACTERS],
            )


def _list_candidates(texts: list[bytes]) -> Columns:
    candidates: list[list[tuple]] = [[] for _ in texts]
    for row, span, snippet in _iter_candidates(texts):
        candidates[row].append((span["kind"], *snippet))
    return {"found": candidates}


def _scan_batch(model: Classifier | None, texts: list[bytes]) -> Columns:
    candidates = list(_iter_candidates(texts))
    snippets = [snippet for _, _, snippet in candidates]
    probabilities = model.probabilities(snippets) if model else [None] * len(snippets)
    secrets: list[list[dict]] = [[] for _ in texts]
    for (row, span, _), probability in zip(candidates, probabilities):
        if span["kind"] != LEARNED_KIND or (model and probability >= model.threshold):
            secrets[row].append(span | {"probability": probability})
    return {"secrets": secrets}
