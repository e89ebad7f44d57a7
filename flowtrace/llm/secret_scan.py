"""Detect and redact credentials.

Three regex patterns catch the obvious cases. A conditional random field (CRF) also tags every line to
find secrets the patterns miss, based on token shape, neighbouring words and file type.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from flowtrace.llm import arrays
from flowtrace.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from flowtrace.llm.frames import (
    prepare_for_udfs,
    with_rewritten_text,
    sample_by_hash,
    sanitised_text,
)
from flowtrace.llm.secret_examples import Example, generate_examples
from flowtrace.llm.secret_features import FEATURE_COUNT, Tokens

# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
MIN_TAGGED_CHARS = 6
REDACTION_MARKER = "[SECRET]"
SAMPLE_DOCUMENTS = 1000
EXCERPT_CHARS = 400
TRAINING_EXAMPLES = 4000
_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_KEY_SUFFIX_PATTERN = re.compile(f"[{_KEY_CHARACTERS}]*")

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]
_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def train_tagger(
    docs: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    n_examples: int = TRAINING_EXAMPLES,
) -> Crf:
    """Train a tagger on synthetic secrets embedded in corpus prose, so it learns what is normal for this corpus.

    The prose is one excerpt of ``EXCERPT_CHARS`` characters from each of at most ``sample_size``
    texts, sampled by hash. An empty corpus falls back to a short list of English words.
    """
    text = sanitised_text()
    text_hash = xxhash64("text")
    excerpt = substring(
        text,
        1 + pmod(text_hash, greatest(length(text) - EXCERPT_CHARS, lit(1))),
        EXCERPT_CHARS,
    )
    sample = sample_by_hash(docs.select(excerpt.alias("text")), sample_size)
    # Words that mix letters and digits may be real secrets, so they must not become negative examples.
    prose = [
        re.sub(r"\S*([A-Za-z][0-9]|[0-9][A-Za-z])\S*", "", row.text) for row in sample
    ]
    return fit_tagger(
        generate_examples(
            [text for text in prose if not pattern_spans(text)], n_examples
        )
    )


def fit_tagger(examples: Iterable[Example]) -> Crf:
    """Fit a tagger to texts labelled with their secret spans."""
    texts, spans = zip(*examples, strict=True)
    tokens = Tokens(pa.array(texts))
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text, offset, text_spans in zip(
        texts, tokens.text_offsets[:-1], spans, strict=True
    ):
        for span in text_spans:
            start, end = np.searchsorted(
                tokens.starts,
                [offset + len(text[:position].encode()) for position in span],
            )
            tags[start:end] = np.where(np.arange(start, end) == start, BEGIN, INSIDE)
    return fit_crf(tokens.features(), tokens.line_offsets, tags, FEATURE_COUNT)


def find_secrets(
    docs: DataFrame, tagger: Crf, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: code point spans (``kind``, ``start``, exclusive ``end``), sorted by start and then kind.

    All pattern matches are included, even if they overlap. The tagger's spans, of kind ``tagged``,
    are added unless a match already covers them. Null and empty texts have no spans, and long texts
    are scanned in full. Rows are processed independently, so duplicates are preserved.

    An assignment's span covers only its value, or starts at its keyword if ``whole_matches`` is set.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scan_texts(texts, tagger, whole_matches), _SPAN_LIST_TYPE)

    scan_udf = arrow_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return prepare_for_udfs(docs).withColumn("secrets", scan_udf(sanitised_text()))


def redact_secrets(
    docs: DataFrame, tagger: Crf, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with ``marker``, and add ``n_redacted``.

    Overlapping spans are merged into one marker. Texts without secrets, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        split_texts = list(
            map(_split_around_spans, texts.to_pylist(), scan_texts(texts, tagger))
        )
        return arrays.struct_array(
            text=pa.array(map(marker.join, split_texts), pa.string()),
            n_redacted=pa.array([len(parts) - 1 for parts in split_texts], pa.int64()),
        )

    return with_rewritten_text(
        prepare_for_udfs(docs),
        arrow_udf(redact_batch, "text string, n_redacted long")(sanitised_text()),
    )


def scan_texts(
    texts: pa.Array, tagger: Crf, whole_matches: bool = False
) -> list[list[Span]]:
    combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for index in np.flatnonzero(pc.match_substring_regex(texts, combined_pattern)):
        spans_by_text[index] = pattern_spans(texts[index].as_py(), whole_matches)
    for index, predicted_spans in tagged_spans(texts, tagger).items():
        starts = [start for _, start, _ in spans_by_text[index]]
        max_ends = [0, *accumulate((end for _, _, end in spans_by_text[index]), max)]
        predicted_spans = _expand_spans(texts[index].as_py(), predicted_spans)
        new_spans = [
            span
            for span in predicted_spans
            if max_ends[bisect_right(starts, span[1])] < span[2]
        ]
        spans_by_text[index] = sorted(
            spans_by_text[index] + new_spans, key=lambda span: span[1]
        )
    return spans_by_text


def pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    spans = [
        (kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def tagged_spans(texts: pa.Array, tagger: Crf) -> dict[int, list[Span]]:
    """Return the tagger's predicted spans keyed by text index, omitting texts that have none."""
    tokens = Tokens(texts)
    tags = tagger.decode(tokens.features(), tokens.line_offsets)
    continues_span = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    continues_span[tokens.line_offsets[:-1]] = False
    starts = tokens.starts[(tags != OUTSIDE) & ~continues_span]
    ends = tokens.ends[(tags != OUTSIDE) & ~np.roll(continues_span, -1)]

    text_indices = np.searchsorted(tokens.text_offsets, starts, "right") - 1
    byte_offsets = np.stack([tokens.text_offsets[text_indices], starts, ends])
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(tokens.data & 0xC0 == 0x80), byte_offsets
    )
    spans_by_text: dict[int, list[Span]] = {}
    for index, start, end in np.column_stack(
        [text_indices, starts - text_starts, ends - text_starts]
    ).tolist():
        if end - start >= MIN_TAGGED_CHARS:
            spans_by_text.setdefault(index, []).append((TAGGED, start, end))
    return spans_by_text


def _expand_spans(text: str, spans: list[Span]) -> Iterator[Span]:
    """Expand sorted spans to the boundaries of their enclosing values, so no key is only partially covered."""
    previous_end = 0
    for kind, start, end in spans:
        if end > previous_end:
            start = previous_end + len(text[previous_end:start].rstrip(_KEY_CHARACTERS))
            previous_end = _KEY_SUFFIX_PATTERN.match(text, end).end()
            yield kind, start, previous_end


def _split_around_spans(text: str, spans: list[Span]) -> list[str]:
    parts, previous_end = [], 0
    for _, start, end in spans:
        if start >= previous_end:
            parts.append(text[previous_end:start])
        previous_end = max(previous_end, end)
    return [*parts, text[previous_end:]]
