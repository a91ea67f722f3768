"""Quality rules from compression bands.

Zstandard shrinks ordinary prose by a factor that depends mostly on the length
of the text. A text that shrinks much more repeats itself; one that hardly
shrinks is random characters. The rule measures the whole document and each
fixed-size chunk of it against limits for that length, so a repetitive or random
passage inside a long document is seen too.

Null and empty texts count zero words and fail. Rows are judged one by one:
repeated rows get equal verdicts, and texts of any length are read whole.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, odd_chunks long, n_chunks long, base_failed boolean, kept boolean")

WHITE = b" \t\n\v\f\r"
# UTF-8 continuation bytes: dropping them leaves one byte for each code point.
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Accepted compression ratios (raw bytes per compressed byte) for texts of up to ``max_bytes``."""
    max_bytes: float
    low: float
    high: float


# Random base64 text in words of any length rarely shrinks more than 1.2 times at 256 bytes, at most 1.24 at 500, 1.31 at
# 1000, 1.37 at 4 KB and 1.39 beyond; prose at least 1.20, 1.36, 1.55, 2.0 and 2.1 times. The lower limits
# lie between the two. Below 150 bytes the ranges meet, so there is no lower limit. The upper limits leave a wide margin.
BANDS = (Band(150, 0.0, 3.0), Band(200, 1.08, 3.0), Band(256, 1.2, 3.0), Band(320, 1.17, 4.0), Band(400, 1.21, 4.0),
         Band(512, 1.28, 4.0), Band(768, 1.32, 4.0), Band(1024, 1.38, 4.0), Band(4096, 1.45, 5.0),
         Band(32768, 1.45, 6.0), Band(float("inf"), 1.45, 8.0))


def text_counts(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows."""
    words = data.split()
    word_chars = len(data.translate(None, WHITE + CONTINUATION))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0  # end: first position that is not counted yet
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def in_band(size: int, ratio: float, bands: tuple[Band, ...]) -> bool:
    band = next(b for b in bands if size <= b.max_bytes)
    return band.low <= ratio <= band.high


def assess_quality(text: Column, bands: tuple[Band, ...] = BANDS, chunk_bytes: int = 8192,
                   max_odd_chunks: float = 0.3, min_words: int = 50, max_repeat_pct: int = 50) -> Column:
    """Struct column with the counts, the compression ratio and the verdict ``kept`` of a text.

    A text fails when it has fewer than ``min_words`` words, when over
    ``max_repeat_pct`` per cent of them repeat in 3-word windows, when its ratio is
    out of band, or when more than the share ``max_odd_chunks`` of its chunks is.
    """
    def assess(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=3)
        ratio_of = lambda data: len(data) / len(packer.compress(data))
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            counts = text_counts(data)
            base_failed = counts[0] < min_words or 100 * counts[4] > max_repeat_pct * counts[0]
            ratio = ratio_of(data) if data else 0.0
            chunks = [data[i:i + chunk_bytes] for i in range(0, len(data), chunk_bytes)]
            odd = 0
            if len(chunks) > 1:
                odd = sum(not in_band(len(c), ratio_of(c), bands) for c in chunks)
            kept = not base_failed and in_band(len(data), ratio, bands) and odd <= max_odd_chunks * len(chunks)
            rows.append((*counts, ratio, odd, len(chunks), base_failed, kept))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in VERDICT.split(", ")])

    return F.pandas_udf(assess, VERDICT)(text)
