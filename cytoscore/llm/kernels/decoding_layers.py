"""Decode nested encodings breadth-first, scan each layer for secrets and map them to source spans."""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import zstandard

Span = tuple[int, int]


class SecretRule(NamedTuple):
    """A rule that flags the pattern's last group if it has at least ``min_length`` characters.

    With ``whole_match``, the reported span covers the full match, such as an entire assignment.
    """

    kind: str
    pattern: re.Pattern
    min_length: int
    whole_match: bool = False


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


# Default rules: credential assignments, cloud access key IDs and long hexadecimal keys.
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    SecretRule("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 6),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]+"), 20),
    SecretRule("hex", re.compile(r"[0-9a-f]{24,}"), 24),
)
UNSCANNED = "unscanned"

BASE64_DIGIT = "[A-Za-z0-9+/_-]"
# The minimum number of digits needed to encode the shortest secret.
MIN_BASE64_DIGITS = 16
BASE64 = re.compile(rf"{BASE64_DIGIT}{{{MIN_BASE64_DIGITS},}}={{0,2}}")
# MIME and PEM wrap base64 into lines of 60 or more digits.
WRAPPED_BASE64 = re.compile(rf"(?:{BASE64_DIGIT}{{60,}}\r?\n)+{BASE64_DIGIT}+={{0,2}}")
CONTROL_BYTES = bytes([*range(9), *range(14, 32), 127])


class _ZstdDecompressor:
    """Adapt Zstandard to the standard library's decompressor interface."""

    unused_data = b""

    def decompress(self, data: memoryview, max_length: int) -> bytes:
        return zstandard.ZstdDecompressor().stream_reader(data).read(max_length)


# Magic bytes and decompressor factory for each compression format.
DECOMPRESSORS = {
    "gzip": (rb"\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": (rb"\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": (rb"BZh[1-9]", bz2.BZ2Decompressor),
    "xz": (rb"\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=2**27)),
    "zstd": (rb"\x28\xb5\x2f\xfd", _ZstdDecompressor),
}
COMPRESSION_MAGIC = re.compile(b"|".join(magic for magic, _ in DECOMPRESSORS.values()))


def _decode_percent_escape(escape: str) -> str:
    return " " if escape == "+" else chr(int(escape[1:], 16))


def _decode_backslash_escape(escape: str) -> str:
    return (
        escape[1]
        if len(escape) == 2
        else chr(min(int(escape[2:].strip("{}"), 16), 0x10FFFF))
    )


def _normalise_confusable(char: str) -> str:
    return (
        ""
        if unicodedata.category(char) == "Cf"
        else unicodedata.normalize("NFKC", char)
    )


class EscapeScheme(NamedTuple):
    """An escape format. Every ``escape`` match is decoded on lines that contain a ``sign`` match."""

    name: str
    sign: re.Pattern
    escape: re.Pattern
    unescape: Callable[[str], str]


HEX_DIGIT = "[0-9A-Fa-f]"
PERCENT_ESCAPE = re.compile(rf"%{HEX_DIGIT}{{2}}")
BACKSLASH_ESCAPE = re.compile(
    rf"""\\(?:u{HEX_DIGIT}{{4}}|U{HEX_DIGIT}{{8}}|u\{{{HEX_DIGIT}{{1,6}}\}}|x{HEX_DIGIT}{{2}}|["'/\\])"""
)
HTML_ENTITY = re.compile(rf"&(?:#[0-9]{{1,7}}|#[xX]{HEX_DIGIT}{{1,6}}|[a-z]{{2,8}});")
# Soft hyphens, zero-width characters and full-width forms of ASCII.
CONFUSABLE_CHAR = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff\uff01-\uff5e]")
# The same characters as raw UTF-8 bytes, produced by decoding percent and backslash escapes.
CONFUSABLE_BYTES = re.compile(r"\xc2\xad|[\xe2\xef][\x80-\xbf]{2}")
ESCAPE_SCHEMES = (
    EscapeScheme("url", PERCENT_ESCAPE, PERCENT_ESCAPE, _decode_percent_escape),
    EscapeScheme(
        "form",
        PERCENT_ESCAPE,
        re.compile(rf"{PERCENT_ESCAPE.pattern}|\+"),
        _decode_percent_escape,
    ),
    EscapeScheme(
        "unicode", BACKSLASH_ESCAPE, BACKSLASH_ESCAPE, _decode_backslash_escape
    ),
    EscapeScheme("entity", HTML_ENTITY, HTML_ENTITY, html.unescape),
    EscapeScheme("lookalike", CONFUSABLE_CHAR, CONFUSABLE_CHAR, _normalise_confusable),
    EscapeScheme(
        "utf8",
        CONFUSABLE_BYTES,
        CONFUSABLE_BYTES,
        lambda raw: raw.encode("latin-1").decode(),
    ),
)


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded text with a span mapping to its parent layer. Raw bytes are stored as Latin-1."""

    text: str
    encoding: str = ""
    parent: DecodedLayer | None = None
    locate: Callable[[int, int], Span] | None = None

    def finding(self, kind: str, start: int, end: int) -> Finding:
        """Map a span of this layer to a finding in the original text, outermost encoding first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.locate(start, end)
            encodings.insert(0, layer.encoding)
            layer = layer.parent
        return Finding(kind, start, end, encodings)


def find_secrets(
    text: str, rules: Sequence[SecretRule], max_decoded: int
) -> list[Finding]:
    """Scan the text and every layer that can be recursively decoded from it for secrets.

    Layers are deduplicated by text and source span, which breaks cycles and merges equivalent
    decoding orders. Layers that would exceed the total budget of ``max_decoded`` characters are
    reported as ``UNSCANNED`` findings.
    """
    findings: dict[tuple, Finding] = {}
    queue = deque([DecodedLayer(text)])
    seen = {(text, 0, len(text))}
    budget = max_decoded
    while queue:
        layer = queue.popleft()
        for kind, pattern, min_length, whole_match in rules:
            for match in pattern.finditer(layer.text):
                start, end = match.span(pattern.groups)
                if end - start >= min_length:
                    span = match.span() if whole_match else (start, end)
                    finding = layer.finding(kind, *span)
                    findings.setdefault(finding[:3], finding)
        for child in _decode_child_layers(layer, budget):
            layer_finding = child.finding(UNSCANNED, 0, len(child.text))
            if (
                dedup_key := (child.text, layer_finding.start, layer_finding.end)
            ) in seen:
                continue
            if len(child.text) > budget:
                findings.setdefault(layer_finding[:3], layer_finding)
            else:
                budget -= len(child.text)
                seen.add(dedup_key)
                queue.append(child)
    kinds = [rule.kind for rule in rules] + [UNSCANNED]
    return sorted(
        findings.values(), key=lambda f: (f.start, kinds.index(f.kind), f.end)
    )


def _decode_child_layers(layer: DecodedLayer, budget: int) -> Iterator[DecodedLayer]:
    for scheme in ESCAPE_SCHEMES:
        for start, end in _matching_line_spans(scheme.sign, layer.text):
            if (child := _unescape_span(layer, scheme, start, end)).text:
                yield child
    wrapped_end = 0
    for token in BASE64.finditer(layer.text):
        # Try all four base64 alignments, since the payload may follow a prefix such as "v1_".
        start, end = token.span()
        for shift in range(min(4, end - start - MIN_BASE64_DIGITS + 1)):
            yield from _decode_base64_span(layer, start + shift, end)
        if start >= wrapped_end and (
            wrapped := WRAPPED_BASE64.match(layer.text, start)
        ):
            wrapped_end = wrapped.end()
            yield from _decode_base64_span(layer, *wrapped.span())
    if layer.parent:
        yield from _decompress_streams(layer, budget)


def _matching_line_spans(pattern: re.Pattern, text: str) -> list[Span]:
    """Return the spans of consecutive lines that contain a match for ``pattern``."""
    spans: list[Span] = []
    end = 0
    while match := pattern.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        if spans and start == end + 1:
            start, _ = spans.pop()
        end = text.find("\n", match.end()) % (len(text) + 1)
        spans.append((start, end))
    return spans


def _unescape_span(
    layer: DecodedLayer, scheme: EscapeScheme, start: int, end: int
) -> DecodedLayer:
    """Decode the escapes in a span. Other text is preserved, as it may contain the secret's name."""
    parts, length, position = [], 0, start
    # One (decoded start, decoded end, source start, source end) entry per escape.
    edits = [(0, 0, start, start)]
    for escape in scheme.escape.finditer(layer.text, start, end):
        parts += [layer.text[position : escape.start()], scheme.unescape(escape[0])]
        length += len(parts[-2]) + len(parts[-1])
        edits.append((length - len(parts[-1]), length, *escape.span()))
        position = escape.end()

    def locate_char(pos: int) -> Span:
        _, new_end, old_start, old_end = edits[
            bisect_right(edits, pos, key=lambda e: e[0]) - 1
        ]
        source_pos = old_end + pos - new_end
        return (old_start, old_end) if pos < new_end else (source_pos, source_pos + 1)

    def locate_span(low: int, high: int) -> Span:
        return locate_char(low)[0], locate_char(high - 1)[1]

    return DecodedLayer(
        "".join(parts) + layer.text[position:end], scheme.name, layer, locate_span
    )


def _decode_base64_span(
    layer: DecodedLayer, start: int, end: int
) -> Iterator[DecodedLayer]:
    """Decode a span as base64, discarding binary noise from false positives such as long words."""
    token = layer.text[start:end]
    digits = "".join(token.split()).rstrip("=")
    raw = base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )
    if COMPRESSION_MAGIC.search(raw):
        yield DecodedLayer(
            raw.decode("latin-1"), "base64", layer, lambda *_: (start, end)
        )
    if 8 * raw[1::2].count(0) > len(raw):
        charset, errors, raw = "utf-16-le", "surrogatepass", raw[: len(raw) & ~1]
    elif len(
        raw.translate(None, CONTROL_BYTES).decode(errors="ignore").encode()
    ) > 0.7 * len(raw):
        charset, errors = "utf-8", "surrogateescape"
    else:
        return
    text = raw.decode(charset, errors)
    line_ends = [match.start() - i for i, match in enumerate(re.finditer(r"\s", token))]

    def locate_span(low: int, high: int) -> Span:
        if len(text) < len(raw):
            low, high = (len(text[:pos].encode(charset, errors)) for pos in (low, high))
        first, last = low * 4 // 3, (high * 4 - 1) // 3
        first, last = (
            start + pos + bisect_right(line_ends, pos) for pos in (first, last)
        )
        return first, last + 1

    yield DecodedLayer(text, "base64", layer, locate_span)


def _decompress_streams(layer: DecodedLayer, budget: int) -> Iterator[DecodedLayer]:
    """Decompress each stream in a layer, reading only enough to detect a budget overrun.

    Any span in the output maps back to the entire compressed stream.
    """
    raw = layer.text.encode("latin-1", "replace")
    for name, (magic, make_decompressor) in (
        DECOMPRESSORS.items() if COMPRESSION_MAGIC.search(raw) else ()
    ):
        for match in re.finditer(magic, raw):
            decompressor = make_decompressor()
            try:
                content = decompressor.decompress(
                    memoryview(raw)[match.start() :], 4 * budget + 4
                )
            except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
                continue
            span = match.start(), len(raw) - len(decompressor.unused_data)
            charset = "latin-1" if COMPRESSION_MAGIC.match(content) else "utf-8"
            if text := content.decode(charset, "replace"):
                yield DecodedLayer(text, name, layer, lambda *_, span=span: span)


def scan(
    texts: pa.Array, rules: Sequence[SecretRule], max_growth: int, min_budget: int
) -> Sequence:
    """Return each text's findings and its redacted text, which is null if there are no findings."""
    findings, redacted = [], []
    for text in texts.fill_null("").to_pylist():
        findings.append(
            find_secrets(text, rules, max(min_budget, max_growth * len(text)))
        )
        parts, position = [], 0
        for kind, start, end, _ in findings[-1]:
            if start >= position:
                parts += [text[position:start], f"[{kind}]"]
            position = max(position, end)
        redacted.append("".join(parts) + text[position:] if parts else None)
    return findings, redacted
