"""Detect and redact credentials.

Three regex patterns detect secrets by format. The lexer detects others by usage: literals assigned
to a sensitive name, directly or through other constants. Each text is scanned within its
partition, so the scan needs no shuffle.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillflow.llm import worker_memory
from tillflow.llm.assignments import parse_assignments, find_highest_weight_targets
from tillflow.llm.batches import prepare_session
from tillflow.operators.layout import repartition_small_scan

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
LITERAL = "literal"

# Suffix patterns for a name's lowercased words, each with the confidence that it holds a secret.
_SENSITIVE_NAMES = (
    (
        r"pass ?(word|wd|phrase)|secret|token|(api|access|private|secret|signing) ?key",
        1.0,
    ),
    (r"\b(pwd|pw|pass|credentials?|auth|authorization|bearer|dsn|salt)", 0.8),
    (r"\b(key|session|cookie|signature)", 0.5),
)
_PLACEHOLDER = re.compile(
    r"true|false|null|none|undefined|required|string|change_?me|redacted|x+|\*+|\.+"
    r"|(your|example|dummy)[\w -]*|[<\[%].*[>\]%s]|\$[A-Z_]+",
    re.IGNORECASE,
)
_CODE_IDENTIFIER = re.compile(r"[^\W\d]+([.-][^\W\d]+)*[.!?:]*")
_CHARACTER_CLASSES = tuple(
    map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9\s]"))
)
# Texts without a match can be skipped: neither the patterns nor the lexer would find anything.
_PREFILTER_PATTERN = "[:=]|#define|</|AKIA|[0-9a-f]{24}"
_SCAN_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, secret_start: int, "
    "name: string, score: double>>, redacted string"
)


class Span(NamedTuple):
    """A finding with code point offsets. The secret itself is ``text[secret_start:end]``."""

    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None = (
        None  # the sensitive name a literal is assigned to, possibly indirectly
    )
    score: float = 1.0


def find_secrets(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, ordered by start and then by kind.

    Spans cover full pattern matches and literals scoring at least ``least_score``. Matches of one
    pattern never overlap, but spans of different kinds may. Null text has no spans.
    """
    docs = repartition_small_scan(docs.select("doc_id", "text"))
    return docs.select("doc_id", _scan(docs, least_score, None)["spans"].alias("spans"))


def redact_secrets(
    docs: DataFrame, least_score: float = 0.5, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent secrets share a single mask. Null text stays null.
    """
    docs = repartition_small_scan(docs)
    return docs.withColumn(
        "text", F.coalesce(_scan(docs, least_score, mask)["redacted"], "text")
    )


def _scan(docs: DataFrame, least_score: float, mask: str | None) -> Column:
    prepare_session(docs.sparkSession)
    result_schema = StructType.fromDDL(_SCAN_SCHEMA)
    scan_batch = partial(_scan_batch, least_score, mask, to_arrow_type(result_schema))

    @F.arrow_udf(result_schema)
    def scan(texts: pa.Array) -> pa.Array:
        worker_memory.begin_step("secrets")
        return scan_batch(texts)

    return scan(F.make_valid_utf8("text"))


def _scan_batch(
    least_score: float, mask: str | None, result: pa.DataType, texts: pa.Array
) -> pa.Array:
    rows = [([], None)] * len(texts)
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    ):
        text = texts[row_index].as_py()
        if spans := _spans(text, least_score):
            rows[row_index] = (
                spans,
                None if mask is None else mask.join(_split_around_secrets(text, spans)),
            )
    return pa.array(rows, result)


def _spans(text: str, least_score: float) -> list[Span]:
    spans = [
        Span(kind, *match.span(), match.start(pattern.groups))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    for assignment, name in find_highest_weight_targets(
        parse_assignments(text), _name_weight
    ).items():
        for start, end in assignment.literals if _name_weight(name) else ():
            score = _name_weight(name) * _literal_weight(
                text[start:end], assignment.quoted
            )
            if score >= least_score:
                spans.append(Span(LITERAL, start, end, start, name, score))
    return sorted(spans, key=lambda span: span.start)


@lru_cache(maxsize=2**12)
def _name_weight(name: str) -> float:
    words = " ".join(re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)).lower()
    return next(
        (
            weight
            for suffix, weight in _SENSITIVE_NAMES
            if re.search(f"({suffix})$", words)
        ),
        0.0,
    )


def _literal_weight(literal: str, is_quoted: bool) -> float:
    """Score a literal by length and character variety. Placeholders and unquoted words score 0."""
    if _PLACEHOLDER.fullmatch(literal) or (
        not is_quoted and _CODE_IDENTIFIER.fullmatch(literal)
    ):
        return 0.0
    num_char_classes = sum(
        bool(char_class.search(literal)) for char_class in _CHARACTER_CLASSES
    )
    weight = min(1.0, len(literal) / 6) * min(1.0, 0.4 + 0.2 * num_char_classes)
    return weight / 4 if literal.count(" ") > 3 else weight


def _split_around_secrets(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the substrings around the secrets, merging overlapping or adjacent spans."""
    covered_end = None
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if covered_end is None or start > covered_end:
            yield text[covered_end:start]
        covered_end = max(covered_end or 0, end)
    yield text[covered_end:]
