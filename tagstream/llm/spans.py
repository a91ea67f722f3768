"""Spans of found text: (start, kind, end) in code points, end exclusive."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

Span = tuple[int, str, int]


def join_spans(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[0], kinds.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def digest(joined: str) -> str:
    return hashlib.sha256(joined.encode()).hexdigest()


def overlaps(start: int, end: int, spans: Iterable[Span]) -> bool:
    return any(start < e and s < end for s, _, e in spans)
