"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Fixed patterns match the standard formats. A character-level BiLSTM-CRF tagger also runs on every text and adds what
the patterns miss, such as ``ann [at] example [dot] org`` or a phone number without its ``+``.
"""

from curbside.llm.pii.detection import find_personal_data, pattern_spans, redact
from curbside.llm.pii.fitting import bootstrap_tagger, fit_tagger
from curbside.llm.pii.patterns import KINDS
from curbside.llm.pii.tagger import SpanTagger

__all__ = [
    "KINDS",
    "SpanTagger",
    "bootstrap_tagger",
    "find_personal_data",
    "fit_tagger",
    "pattern_spans",
    "redact",
]
