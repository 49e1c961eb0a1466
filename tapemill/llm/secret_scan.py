"""Secret detection and redaction.

Matches of the three base patterns are always reported. Other base64 and hex strings are treated as candidates: they
are decoded and reported only if they parse as a private key or a signed token. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8, struct

from tapemill.llm.batches import set_default_arrow_batch_size
from tapemill.llm.columns import with_struct_fields
from tapemill.llm.key_formats import (
    detect_base64_key_format,
    is_signed_jwt,
    private_key_kind,
)

# Maps each kind to (regex whose only capture group is the secret, minimum secret length).
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Every key format starts with an ASN.1 SEQUENCE tag, magic bytes or a PEM header, so its base64 and hex encodings have
# a known prefix. Base64 may be line-wrapped, including with JSON-escaped line breaks.
_LINE_BREAK_PATTERN = r"(?:\\[rn]|[\t\n\r ])+"
_BASE64_KEY_RE = re.compile(
    rf"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?=M[A-I][A-Za-z0-9+/]{{38}}|b3BlbnNzaC1rZXktdjEA|LS0tLS1CRUdJTi)"
    rf"(?:[A-Za-z0-9+/]{{40,}}+{_LINE_BREAK_PATTERN})*+[A-Za-z0-9+/]*+={{0,2}}"
)
_BASE64_LINE_RE = re.compile(rf"([A-Za-z0-9+/=]+)(?:{_LINE_BREAK_PATTERN})?")
_HEX_KEY_RE = re.compile(
    r"(?<![0-9a-f])(?:30|6f70656e737368)[0-9a-f]{40,}", re.ASCII | re.IGNORECASE
)
_JWT_RE = re.compile(r"(?<![\w-])e[wy][\w-]{12,}+\.[\w-]*+\.[\w-]{40,}", re.ASCII)

# Matches any text that contains a candidate. Runs over whole batches in linear time, so other texts skip the full scan.
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in BASE_PATTERNS.values()), r"[A-Za-z0-9+/_-]{40}"]
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def _find_base_spans(text: str, whole_matches: bool) -> Iterator[Span]:
    group_index = 0 if whole_matches else 1
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            (kind, *match.span(group_index))
            for match in matches
            if len(match[1]) >= min_length
        )


def _find_key_in_lines(lines: list[re.Match]) -> list[Span]:
    kind = detect_base64_key_format("".join(line[1] for line in lines))
    return [(kind, lines[0].start(1), lines[-1].end(1))] if kind else []


def _find_base64_keys(candidate: re.Match) -> list[Span]:
    """Parse a candidate as a line-wrapped key, a wrapped key followed by an unrelated word, or one key per line."""
    lines = list(_BASE64_LINE_RE.finditer(candidate.string, *candidate.span()))
    return (
        _find_key_in_lines(lines)
        or _find_key_in_lines(lines[:-1])
        or [span for line in lines for span in _find_key_in_lines([line])]
    )


def _find_validated_spans(text: str) -> Iterator[Span]:
    for candidate in _BASE64_KEY_RE.finditer(text):
        yield from _find_base64_keys(candidate)
    for match in _HEX_KEY_RE.finditer(text):
        if len(match[0]) % 2 == 0 and (
            kind := private_key_kind(bytes.fromhex(match[0]))
        ):
            yield kind, *match.span()
    yield from (
        ("signed_token", *match.span())
        for match in _JWT_RE.finditer(text)
        if is_signed_jwt(match[0])
    )


def _scan_texts(
    texts: pa.Array, whole_matches: bool = False
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield ``(row_index, text, spans)`` for each text that passes the prefilter."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_index].as_py()
        yield row_index, text, sorted(
            [*_find_base_spans(text, whole_matches), *_find_validated_spans(text)],
            key=lambda span: span[1],
        )


def scan_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans with code point offsets and an exclusive end.

    Spans are sorted by start, then by kind in ``BASE_PATTERNS`` order, with validated keys and tokens last. Spans of
    different kinds may overlap. For an assignment, the span covers only the value, or the keyword through the value if
    ``whole_matches`` is set. Rows are scanned independently, and null or empty text yields an empty array.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secrets(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row_index: spans
            for row_index, _, spans in _scan_texts(texts, whole_matches)
        }
        return pa.array(
            [spans_by_row.get(row_index, []) for row_index in range(len(texts))],
            _SPANS_TYPE,
        )

    set_default_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(
        docs, struct(find_secrets(make_valid_utf8("text")).alias("secrets"))
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each span that ``scan_secrets`` finds in ``text`` with ``mask``, merging overlapping spans.

    No rows are dropped. Null texts, texts without secrets and all other columns are unchanged.
    """

    @arrow_udf("string")
    def mask_secrets(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row_index: _mask_spans(text, spans, mask)
            for row_index, text, spans in _scan_texts(texts)
            if spans
        }
        return pa.array(
            [redacted_by_row.get(row_index) for row_index in range(len(texts))],
            pa.string(),
        )

    set_default_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "text", coalesce(mask_secrets(make_valid_utf8("text")), "text")
    )
