"""Data augmentation for labelled spans, so the tagger learns formats that are missing from the training labels."""

from __future__ import annotations

import re
import string
from random import Random

# Alternative formats for each PII kind. In templates, 0 stands for any digit, since the tagger ignores digit values.
_EMAIL_SEPARATORS = (
    ("@", "."),
    ("@", "."),
    (" @ ", "."),
    ("[at]", "."),
    ("(at)", "."),
    (" [at] ", "."),
    ("[at]", "[dot]"),
    (" [at] ", " [dot] "),
    (" (at) ", " (dot) "),
)
_IP_SEPARATORS = (".", ".", ".", "[.]", "(.)", "[dot]")
_FORMAT_TEMPLATES = {
    "card": (
        *(separator.join(["0000"] * 4) for separator in ("", " ", "-", ".", "/")),
        "0000 000000 00000",
    ),
    "phone": (
        "(000) 000-0000",
        "000-000-0000",
        "000.000.0000",
        "0-000-000-0000",
        "+00 00 0000 0000",
        "+00000000000",
    ),
}

# Numbers and symbols that are not PII: dates, times, amounts, versions, ISBNs, counters and citations.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "0000-00-00",
        "0000-00-00 00:00:00",
        "00.00.0000 00:00",
        "00/00/0000",
        "0000-0000",
        "00:00",
    ),
    *(
        "0,000,000,000",
        "000,000,000",
        "$000.00",
        "0.000000000",
        "00%",
        "v0.00.0",
        "000-0-000-00000-0",
    ),
    *("0", "00", "000", "0000", "00 000 0 00 000", "(0000)", "[00]", "@"),
)
_WORD_PATTERN = re.compile(r"[^\W\d_]{2,12}")


def augment_span(kind: str, span_text: str, context: str, rng: Random) -> str:
    """Rewrite a span in a random format. Email addresses are also rebuilt using words sampled from ``context``."""
    if kind == "email":
        words = _WORD_PATTERN.findall(context) or ["a"]
        local_part = rng.choice(".._-").join(
            rng.choices(words, k=rng.randint(1, 2))
        ) + rng.choice(("", "", "00"))
        domain = rng.choice(
            [
                span_text.rpartition("@")[2],
                f"{rng.choice(words)}.{rng.choice(words)[:3]}",
            ]
        )
        at, dot = rng.choice(_EMAIL_SEPARATORS)
        return local_part + at + domain.replace(".", dot)
    if kind == "ip":
        return rng.choice(_IP_SEPARATORS).join(
            rng.choices(("0", "00", "000", "000"), k=4)
        )
    return rng.choice(_FORMAT_TEMPLATES[kind])


def generate_hard_negative(rng: Random) -> str:
    """Return a random hex digest or another string of digits or symbols that must not be tagged as PII."""
    if rng.random() < 0.2:
        return "".join(rng.choices(string.hexdigits[:16], k=rng.randint(20, 40)))
    return rng.choice(_HARD_NEGATIVE_TEMPLATES)
