"""Find personal data and secrets: by fixed patterns, and by boosted trees over candidates.

E-mail addresses, IP addresses, payment cards and international phone numbers follow strict
patterns. Generous generators then propose what people also write: national phone numbers,
spelled-out e-mail addresses, bank accounts, passwords and access tokens, and postal addresses.
Boosted trees judge these by their format and the words around them, and those above the
calibrated threshold of their kind join the spans.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.batches import texts, with_computed
from salesmart.llm.boosting import BoostedTrees, threshold_for

#: Kinds that have a fixed pattern.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "iban", "secret", "address")
EMAIL, IP, CARD, PHONE, IBAN, SECRET, ADDRESS = range(len(KINDS))
SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
#: Share of training examples above the threshold that have to be personal data.
PRECISION = 0.99

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit before the start would have been part of the same match.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_NUMBER = re.compile(r"(?<![\w.,/-])\(?[0-9][0-9 ()./-]{5,28}[0-9](?![\w/-])")
_SPELLED = re.compile(
    r"(?<![\w.-])[\w.-]{1,40}(?: ?[\[(] ?at ?[\])] ?| at )[\w-]{1,40}(?:(?: ?[\[(] ?dot ?[\])] ?| dot )[\w-]{2,20}){1,3}(?![\w-])", re.I
)
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
_TOKEN = re.compile(r"(?<![\w+/=-])[A-Za-z0-9_+/-]{16,}={0,2}(?![\w+/=-])")
_SECRET_WORD = r"(?:pass(?:word|wd|phrase|wort)|pwd|secret|token|credentials?|bearer|(?:api|access|private|auth)[ _-]?key|mot de passe|contraseña)"
#: Every word for a secret holds one of these, which are quick to look for.
_SECRET_PARTS = ("passw", "passp", "passe", "pwd", "secret", "token", "credential", "bearer", "key", "contraseña")
_ASSIGNED = re.compile(rf"{_SECRET_WORD}[\"']?(?: is | ?[:=] ?)[\"']?([^\s\"'<>]{{6,}})", re.I)
#: How access tokens of well-known services begin.
_ISSUED = ("AIza", "AKIA", "ASIA", "eyJ", "ghp_", "github_pat_", "glpat-", "sk-", "xoxb-", "xoxp-")
_NAME = r"[A-ZÀ-Ý][\w'-]{0,30}"
_STREETS = (
    # 12 Oak Hill Road
    re.compile(
        rf"(?<![\w.,-])[0-9]{{1,5}}[A-Za-z]? (?:{_NAME} ){{1,3}}"
        r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Place|Square|Way|Terrace)(?!\w)"
    ),
    # Lange Gasse 12a, Bergstraße 7
    re.compile(r"(?<!\w)[A-ZÄÖÜ][\w-]{0,30}(?: ?[Ss]traße| ?[Ss]trasse|str\.| ?[Ww]eg| ?[Gg]asse| ?[Aa]llee| ?[Pp]latz) [0-9]{1,4}[a-z]?(?!\w)"),
    # 12 rue de la Paix
    re.compile(rf"(?<![\w.,-])[0-9]{{1,4}}(?: bis| ter)?,? (?:rue|avenue|boulevard|place|chemin|allée|quai) (?:de la |de |du |des |d')?{_NAME}(?!\w)"),
    # Calle de Alcalá 12
    re.compile(rf"(?<!\w)(?:Calle|Avenida|Plaza|Paseo) (?:de la |de |del )?{_NAME}(?: {_NAME})?,? [0-9]{{1,4}}(?!\w)"),
)

_NEAR = re.compile(r"\b(?:call|phone|tel|telephone|mobile|fax|cell|reach|contact|mail|e-mail|email|write|card|visa)\b", re.I)
_FAR = re.compile(r"\b(?:order|version|isbn|page|date|invoice|item|id|part|total|price|model|no|ref|serial|between)\b", re.I)
_SECRET_NEAR = re.compile(rf"(?<![A-Za-z]){_SECRET_WORD}(?![A-Za-z])", re.I)
_SECRET_NEXT = re.compile(rf"(?<![A-Za-z]){_SECRET_WORD}[\"']?(?: is)? ?[:=]? ?[\"']?$", re.I)
_CHECKSUM_NEAR = re.compile(r"(?<![A-Za-z])(?:commit|sha-?[0-9]*|md5|checksum|hash|digest|uuid|guid|revision|etag|file|path|class|function|https?)(?![A-Za-z])", re.I)
_PLACE_NEAR = re.compile(r"\b(?:lives?|living|home|house|address|adresse|ship|deliver|moved|visit|resides?|wohnt|habite|vive|dirección)\b", re.I)
_YEAR_NEAR = re.compile(r"\b(?:in|since|by|until|during|of)\s*$", re.I)
_CLASSES = re.compile("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid_iban(text: str) -> bool:
    """Whether the check digits of a bank account number are right."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans by the fixed patterns: number of the kind, start and end, in that order.

    Each pattern takes its matches from left to right; one that fails its check is dropped.
    """
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL)) if at > done else at
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((0, start, match.end()))
            done = match.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans that may be personal data; they may overlap."""
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            n = len(_digits(m[0]))
            if n >= 7:
                yield PHONE if n < 14 else CARD, *m.span()
        for m in _IBAN.finditer(text):
            yield IBAN, *m.span()
            # The last group may be a word that follows the number.
            if " " in m[0]:
                yield IBAN, m.start(), m.start() + m[0].rindex(" ")
        for m in _TOKEN.finditer(text):
            if _DIGIT.search(m[0]) and not m[0].isdigit():
                yield SECRET, *m.span()
        for street in _STREETS:
            for m in street.finditer(text):
                yield ADDRESS, *m.span()
    lower = text.lower()
    if any(part in lower for part in _SECRET_PARTS):
        for m in _ASSIGNED.finditer(text):
            yield SECRET, m.start(1), m.start(1) + len(m[1].rstrip(".,;:)"))
    if "dot" in lower:
        for m in _SPELLED.finditer(text):
            yield EMAIL, *m.span()


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Kind and format of a span, and the words around it."""
    span, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    digits = _digits(span)
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    runs = _CLASSES.findall(span) or [""]
    return [
        *(kind == k for k in range(len(KINDS))),
        len(digits),
        len(groups),
        groups[0],
        groups[-1],
        max(groups),
        span.count("("),
        span.count("."),
        span.count("/"),
        span.count("-"),
        span.startswith(("0", "(")),
        len(digits) > 12 and luhn(digits),
        sum(map(str.isalpha, span)),
        sum(c in "[(" for c in span),
        len(_NEAR.findall(before)),
        len(_FAR.findall(before)),
        len(_NEAR.findall(after)),
        kind == IBAN and valid_iban(span),
        span.startswith(_ISSUED),
        len(span),
        len(runs) / max(1, len(span)),
        max(map(len, runs)),
        len(set(span)),
        sum(not c.isalnum() for c in span),
        before.endswith(("=", "= ", ":", ": ", '"', "'")),
        len(_SECRET_NEAR.findall(before)),
        bool(_SECRET_NEXT.search(before)),
        len(_CHECKSUM_NEAR.findall(before)),
        len(_PLACE_NEAR.findall(before)),
        bool(_YEAR_NEAR.search(before)) and span[:2] in ("18", "19", "20") and groups[0] == 4,
    ]


#: Made-up spans by kind: words that lead to them and forms to fill, for personal data and for
#: what only looks like it. In forms # is a digit, + one from 2 to 9, * a letter or digit, ^ a
#: capital or digit, ~ a hexadecimal digit, and names in braces are drawn from `_WORDS`.
_PERSONAL = {
    EMAIL: (("mail", "write", "e-mail", "contact", ""), ("{who} at {host} dot com", "{who} [at] {host} [dot] org", "{who}(at){host}(dot)net")),
    PHONE: (
        ("call", "phone", "tel", "my mobile is", "reach me at", "fax", "contact", "", "", ""),
        ("(+##) +##-####", "+##-+##-####", "+##.+##.####", "0## #######", "0### ######", "0## ### ## ##"),
    ),
    SECRET: (
        ("token =", "password:", "api_key =", "secret:", "Bearer", "access key", "export TOKEN=", "the password is", "auth_key:"),
        ('"' + "~" * 40, "~" * 32, "*" * 20, "*" * 36, '"' + "*" * 64, *(start + tail for start in _ISSUED for tail in ("*" * 24, "^" * 16)), "{word}####", "{word}-{word}-##", "*****#**"),
    ),
    ADDRESS: (
        ("lives at", "address:", "ship to", "moved to", "home:", "wohnt", "habite", "vive en", "", "", ""),
        ("### {Name} Street", "## {Name} {Name} Road", "+ {Name} Ave", "{Name}straße ##", "{Name}weg #", "## rue de {Name}", "Calle {Name} ##", "1### {Name} Lane"),
    ),
}
_OTHER = {
    EMAIL: (("",), ("look at {it} dot on", "stay at {it} dot here", "was at {it} dot below")),
    PHONE: (
        ("order", "version", "isbn", "page", "date", "invoice", "item id", "total", "serial", "", "", ""),
        (
            "20##-0#-1#", "1#/0#/20##", "20##-0#-1# 1#", "978-#-##-######-#", "########", "##########", "#.#.#.##.###", "20##-20##",
            "#### #### ####", "###.###.###", "############",
        ),
    ),
    CARD: (("order", "serial", "id", "", ""), ("################", "##############", "#### #### #### ####")),
    SECRET: (
        ("commit", "sha1:", "md5 =", "checksum:", "uuid", "file", "class", "https://", "see", "the", "", "", "token", "password:", "secret is", "password: none, see", "the secret of"),
        ("~" * 40, "~" * 32, "~" * 64, "*" * 24, "*" * 36, "^" * 20, "^" * 24, "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~", "{word}-{word}-{word}-20##", "{word}/{word}/{word}##", "{word}_{word}_{word}_v#", "{Name}{Name}{Name}#"),
    ),
    ADDRESS: (("in", "since", "by", "during"), ("19## {Name} Street", "20## {Name} Road", "20## {Name} {Name} Drive")),
}
_WORDS = {
    "who": ("ann", "b.lee", "kim", "info", "jo-max", "sales"),
    "host": ("mail", "post", "example", "firm"),
    "it": ("the", "one", "each"),
    "word": ("summer", "report", "window", "garden", "orange", "planet", "letter", "market"),
    "Name": ("Oak", "Linden", "Hill", "Mill", "Berg", "Garten", "Victor", "Church"),
}
_DRAWN = {"#": "0123456789", "+": "23456789", "~": "0123456789abcdef", "^": string.ascii_uppercase + string.digits, "*": string.ascii_letters + string.digits}


def _account(rng: random.Random, valid: bool) -> str:
    """A bank account number, with right or wrong check digits."""
    country, rest = rng.choice(("DE", "FR", "ES", "GB", "NL")), "".join(rng.choices("0123456789", k=rng.choice((16, 18, 20))))
    check = next(c for c in range(2, 99) if valid_iban(f"{country}{c:02}{rest}"))
    plain = f"{country}{check if valid else (check + rng.randint(1, 90)) % 97:02}{rest}"
    return rng.choice((plain, " ".join(plain[i : i + 4] for i in range(0, len(plain), 4))))


def examples(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of candidates in sentences made up from templates, half of each kind."""
    rng = random.Random(seed)

    def words() -> str:
        return " ".join(rng.choice(("the", "from", "and", "this", "soon", "it", "was", "here")) for _ in range(rng.randint(0, 5)))

    x, y = [], []
    while len(y) < n:
        yes = len(y) % 2 == 0
        forms = _PERSONAL if yes else _OTHER
        kind = rng.choice((*forms, IBAN))
        if kind == IBAN:
            lead, span = rng.choice(("account", "pay to", "IBAN", "", "")), _account(rng, yes)
        else:
            leads, shapes = forms[kind]
            lead, shape = rng.choice(leads), rng.choice(shapes)
            if shape.startswith(_ISSUED):
                lead = rng.choice((lead, "", "see"))
            if kind == SECRET and not yes and _SECRET_NEXT.search(lead):
                shape = rng.choice(("{word}", "{word}{word}", "{word}-{word}"))
            shape = "".join(rng.choice(_DRAWN[c]) if c in _DRAWN else c for c in shape)
            span = re.sub("{(\\w+)}", lambda m: rng.choice(_WORDS[m[1]]), shape)
        text = f"{words()} {lead} "
        if span[0] == '"':
            text, span = text + '"', span[1:]
        start = len(text)
        text += f"{span} {words()}"
        x.append(features(text, kind, start, start + len(span)))
        y.append(yes)
    return np.array(x, float), np.array(y, float)


@lru_cache(maxsize=1)
def trained(n: int = 6000) -> tuple[BoostedTrees, np.ndarray]:
    """The trees and a threshold for each kind, set on examples that they have not seen.

    No threshold lies below even odds.
    """
    trees = BoostedTrees(rounds=100).fit(*examples(n, seed=1))
    x, y = examples(n, seed=2)
    scores = trees.score(x)
    thresholds = [threshold_for(scores[own], y[own], PRECISION) for own in x[:, : len(KINDS)].T > 0]
    return trees, np.maximum(thresholds, 0.5)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `personal_data` to every document: kind, start, end (characters) and by_pattern.

    Spans are in order of their kind as listed in `KINDS`, then of their start. Those of the
    fixed patterns are always there. Further ones never touch them or each other; of those that
    overlap, the most certain stays, then the longest. Null and empty texts have none.
    """
    trees, thresholds = trained()
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
    )

    def spans(block: list[str]) -> list[list[tuple]]:
        out, further = [], []
        for i, t in enumerate(block):
            fixed = pattern_spans(t)
            out.append([(*s, True) for s in fixed])
            for k, start, end in candidates(t):
                if all(end <= s or start >= e for _, s, e in fixed):
                    further.append((i, k, start, end))
        if further:
            scores = trees.score(np.array([features(block[i], k, s, e) for i, k, s, e in further], float))
            sure = [(p, c) for p, c in zip(scores.tolist(), further) if p >= thresholds[c[1]]]
            for _, (i, k, start, end) in sorted(sure, key=lambda f: (-round(f[0], 2), f[1][2] - f[1][3], f[1])):
                if all(end <= s[1] or start >= s[2] for s in out[i]):
                    out[i].append((k, start, end, False))
        return [sorted(found) for found in out]

    def setup():
        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            rows = [[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": b} for k, s, e, b in f] for f in spans(texts(block, text))]
            return [pa.array(rows, kind)]

        return compute

    return with_computed(docs, text, f"personal_data {SPANS}", setup)
