"""Column functions that detect and redact PII. Each scans the full text, and none requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from curbside.llm.columns import as_column
from curbside.llm.pii.patterns import KINDS, Span, is_plausible, match_patterns
from curbside.llm.pii.tagger import SpanTagger
from curbside.llm.texts import decoded, map_texts

_CHUNK_BYTES = 2 << 20


def pattern_spans(text: Column | str) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each pattern match. Null or empty text has no spans."""

    def find_spans(texts: list[bytes]) -> list[list[tuple]]:
        return [
            [(KINDS[kind], start, end) for start, kind, end in match_patterns(text)]
            for text in decoded(texts)
        ]

    return map_texts(
        text, find_spans, "array<struct<kind: string, start: long, end: long>>"
    )


def find_personal_data(text: Column | str, tagger: SpanTagger) -> Column:
    """Return the PII spans in a text of any length. Null or empty text has no spans.

    Every pattern match is included. A tagger span is added if it passes validation for its kind and is not fully
    covered by pattern matches, so spans may overlap. Identical texts always produce identical spans.

    Returns:
        An array of ``kind``, ``start`` and ``end`` (code points, exclusive), ``by_pattern`` and ``by_tagger``,
        sorted by start, then kind (in ``KINDS`` order), then end.
    """

    def find_spans(texts: list[bytes]) -> list[list[tuple]]:
        return [
            [
                (KINDS[span[1]], span[0], span[2], span in matched, span in tagged)
                for span in sorted(matched | tagged)
            ]
            for matched, tagged in _detect_spans(decoded(texts), tagger)
        ]

    return_type = "array<struct<kind: string, start: long, end: long, by_pattern: boolean, by_tagger: boolean>>"
    return map_texts(text, find_spans, return_type, _CHUNK_BYTES)


def redact(text: Column | str, tagger: SpanTagger) -> Column:
    """Replace the spans from :func:`find_personal_data` with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    Overlapping spans are merged and use the first span's placeholder. Other text is unchanged, and null stays null.
    """

    def redact_batch(batch: list[bytes]) -> list[str | None]:
        texts = decoded(batch)
        spans_per_text = [
            sorted(matched | tagged) for matched, tagged in _detect_spans(texts, tagger)
        ]
        return [
            _mask_spans(text, spans) if spans else None
            for text, spans in zip(texts, spans_per_text, strict=True)
        ]

    # The UDF returns null for unchanged texts to avoid serializing them back to the JVM.
    return coalesce(
        map_texts(text, redact_batch, "string", _CHUNK_BYTES),
        as_column(text).cast("string"),
    )


def _detect_spans(
    texts: list[str], tagger: SpanTagger
) -> list[tuple[set[Span], set[Span]]]:
    """Return, for each text, the pattern spans and the tagger spans that confirm or supplement them."""
    detections = []
    for text, predicted in zip(texts, tagger.tag(texts), strict=True):
        matched = set(match_patterns(text))
        tagged = matched.intersection(predicted)
        if len(tagged) < len(predicted):
            covered = bytearray(len(text))
            for start, _, end in matched:
                covered[start:end] = b"\x01" * (end - start)
            for start, kind, end in predicted:
                if 0 in covered[start:end] and is_plausible(text, (start, kind, end)):
                    tagged.add((start, kind, end))
        detections.append((matched, tagged))
    return detections


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, kind, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{KINDS[kind].upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
