"""Secret scanning: fixed patterns plus a compression test for strings that no pattern names.

Every run of key characters that stands near a sensitive word is a candidate.
A zstandard compressor is primed with a dictionary of common identifiers and the
text around the candidate; the bytes that the candidate adds to the compressed
output measure how new it is. Identifiers and words are built from pieces the
dictionary holds and cost few bytes, while key material costs as much as a random
string of its length and alphabet and is reported.

Null and empty texts have no spans. Texts are scanned whole, whatever their length.
Repeated rows get equal results, each by itself.
"""

from __future__ import annotations

import math
import random
import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.llm.spans import Span, digest, join_spans, overlaps

KINDS = ("assign", "access", "hex", "novel")
RESULT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Words that announce a credential; at most NEAR characters, line breaks included, lie between a candidate and one of them.
SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key", "api-key", "api key", "private_key",
             "private key", "access_key", "access key", "credential", "bearer", "authorization", "client_id",
             "signature", "passphrase", "webhook")
SENSITIVE_AT = re.compile("|".join(map(re.escape, SENSITIVE)), re.I | re.A)
NEAR = 64
MIN_KEY = 16
# Signed tokens are several runs joined by dots.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}(?:\.[A-Za-z0-9+/_=-]{%d,})*" % (MIN_KEY, MIN_KEY))
DIGIT = re.compile(r"[0-9]")
# A run of letters written as words are: lower-case with or without a capital in front, or all capitals.
WORD_FORM = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{3,}")
# A key block up to its END line, or to its last whole line where that is missing; "\n" may be written out, as in JSON.
KEY_BEGIN = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
KEY_END = re.compile(r"-----(?:BEGIN|END) ")
KEY_LINES = re.compile(r"(?:(?:\s|\\[rn])*[A-Za-z0-9+/=]{%d,}(?![^\s\\\"']))*" % MIN_KEY)
LINE_BREAK = re.compile(r"\s|\\[rn]")

# Frequent pieces of identifiers, file names and addresses in source code and configuration.
IDENTIFIERS = (
    "access account address algorithm application argument array async attribute authentication authorization backend "
    "buffer callback certificate channel character checksum children class client cluster collection column command "
    "component config configuration connection constant container content context controller cookie counter create "
    "credentials database datetime default delete description development directory document documentation element encoding endpoint "
    "environment error exception execute expiration false field filename filter folder format frontend function generate get "
    "handler hash header hostname identifier implementation import index information initialize input instance integer "
    "interface internal iterator kubernetes language length library listener localhost location logger manager message "
    "metadata method middleware migration model module namespace network notification null number object operation "
    "option organization output package parameter parent partition password path pattern permission pipeline placeholder "
    "platform pointer policy position primary private process production project property protocol provider public query "
    "queue reader record reference register release remote repository request resource response result return route "
    "schema scope secret security sequence serializer server service session settings signature source staging static "
    "status storage stream string structure subscription suffix system table target template temporary test thread "
    "timeout timestamp token transaction transform true type undefined update upload user username utils validate value "
    "variable version virtual webhook widget window worker writer www http https com org net example json yaml xml html "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000 11111111 12345678 2020 2021 2022 2023 2024 2025"
)

# Words of other languages, for their letter pairs.
FOREIGN_WORDS = (
    "wahrscheinlichkeit rechnung berechtigung zwischen schlüssel geschichte gesellschaft wirtschaft verschlüsselung nachricht "
    "durchführung sicherheit benutzer kennwort zugriff öffentlich entwicklung möglichkeit aujourd quelques développement "
    "utilisateur authentifier connaissance beaucoup question chiffrement desarrollo contraseña usuario conocimiento "
    "seguridad ejemplo siguiente izquierda trabajo mejor"
)


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns; matches that fail their length rule are dropped."""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def added_bytes(candidate: str, known: str) -> int:
    """Compressed bytes that ``candidate`` adds to a text that ends with ``known``."""
    primed = zstandard.ZstdCompressionDict(known.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


def alphabet(candidate: str) -> str:
    """The characters that a random string like ``candidate`` is drawn from."""
    used = set(candidate.rstrip("="))
    for digits in ("0123456789abcdef", "0123456789ABCDEF"):
        if used <= set(digits) and not used <= set(string.digits):
            return digits
    sets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    return "".join(chars for chars in sets if used & set(chars)) + "".join(sorted(used & set("+/_-")))


@lru_cache(maxsize=10_000)
def random_cost(length: int, chars: str, identifiers: str) -> float:
    """Mean compressed bytes of random strings of this length and alphabet."""
    rng = random.Random(length)
    return sum(added_bytes("".join(rng.choices(chars or "=", k=length)), identifiers) for _ in range(3)) / 3


def novelty(candidate: str, context: str, identifiers: str = IDENTIFIERS) -> float:
    """Compressed bytes that ``candidate`` adds, given its context and the identifiers, as a share of a random string's."""
    size = len(candidate)
    sampled = min(size, 4096)  # from here on the cost grows in proportion to the length
    # The dictionary ends with the context, where matches are cheapest.
    return added_bytes(candidate, f"{identifiers}\n{context}") / (random_cost(sampled, alphabet(candidate), identifiers) * size / sampled)


@lru_cache(maxsize=4)
def pair_bits(identifiers: str) -> dict[str, float]:
    """Bits that the second letter of each pair costs after the first, by the words known."""
    words = re.findall("[a-z]+", f"{identifiers} {FOREIGN_WORDS}".replace(string.ascii_lowercase, "").lower())
    pairs = Counter(a + b for word in words for a, b in zip(word, word[1:]))
    firsts = Counter(a for word in words for a in word[:-1])
    letters = string.ascii_lowercase
    return {a + b: -math.log2((pairs[a + b] + 0.3) / (firsts[a] + 0.3 * 26)) for a in letters for b in letters}


def made_of_words(candidate: str, identifiers: str = IDENTIFIERS) -> bool:
    """Whether a string reads as words: the letter pairs of known words encode its letters in fewer bits than chance.

    Zstandard stores short strings as they are, so it cannot tell paths, file names and unknown
    long words from random characters. In a string with digits, runs written as words must
    make up 60 % of the letters and digits and cost a tenth less than chance; of random keys
    of 16 characters fewer than 1 in 200 do, and of longer ones still fewer.
    """
    bits = pair_bits(identifiers)
    mixed = DIGIT.search(candidate)
    runs = WORD_FORM.findall(candidate) if mixed else re.findall("[A-Za-z]+", candidate)
    if mixed and sum(map(len, runs)) < 0.6 * sum(map(str.isalnum, candidate)):
        return False
    costs = [bits[run[i:i + 2]] for run in map(str.lower, runs) for i in range(len(run) - 1)]
    return sum(costs) <= (0.9 if mixed else 1) * math.log2(26) * len(costs)


def key_blocks(text: str) -> list[tuple[int, int]]:
    """Start and end of the body of each private key block."""
    found = []
    for begin in KEY_BEGIN.finditer(text) if "PRIVATE KEY" in text else ():
        end = KEY_END.search(text, begin.end())
        if end and end[0].endswith("END "):
            stop = end.start()
        else:
            stop = KEY_LINES.match(text, begin.end()).end()
        body = text[begin.end():stop]
        lead = re.match(r"(?:\s|\\[rn])*", body).end()
        tail = re.search(r"(?:\s|\\[rn])*\Z", body).start()
        if tail - lead >= MIN_KEY:
            found.append((begin.end() + lead, begin.end() + tail))
    return found


def novel_spans(text: str, known: list[Span], min_novelty: float, context_chars: int) -> list[Span]:
    """Incompressible key blocks, and candidates in a sensitive context that no known span overlaps."""
    words = [m.span() for m in SENSITIVE_AT.finditer(text)]
    if not words:
        return []
    around = lambda start, end: text[max(0, start - context_chars):start] + text[end:end + context_chars]
    is_key = lambda key, context: not made_of_words(key) and novelty(key, context) >= min_novelty
    found = [(start, "novel", end) for start, end in key_blocks(text)
             if is_key(LINE_BREAK.sub("", text[start:end]), around(start, end))]
    taken = known + found
    starts, ends = [w[0] for w in words], [w[1] for w in words]
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        before, after = bisect_right(ends, start) - 1, bisect_left(starts, end)
        near = before >= 0 and start - ends[before] <= NEAR or after < len(starts) and starts[after] - end <= NEAR
        if near and not overlaps(start, end, taken) and is_key(m[0], around(start, end)):
            found.append((start, "novel", end))
    return found


def scan_secrets(text: Column, min_novelty: float = 0.9, context_chars: int = 512) -> Column:
    """Struct column: counts of the fixed kinds, their digest, and all spans of a text."""
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            base = base_spans(text)
            count = lambda kind: sum(s[1] == kind for s in base)
            every = base + novel_spans(text, base, min_novelty, context_chars)
            rows.append((count("assign"), count("access"), count("hex"),
                         digest(join_spans(base, KINDS)), join_spans(every, KINDS)))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in RESULT.split(", ")])

    return F.pandas_udf(scan, RESULT)(text)
