"""Personal data in texts: patterns propose spans, validators confirm them, context words adjust the score."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import cut, free_name, with_result, with_text

#: Kinds whose plain pattern is enough to report a span.
PLAIN = ("email", "ip", "card", "phone")
KINDS = (*PLAIN, "iban")
#: Score of a confirmed span, and the words around it that raise the score.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9}
#: Numbers without a country prefix need a word beside them.
NATIONAL_PHONE_SCORE = 0.3
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|adresse)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|payment|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|mobile|call|fax|telefon|telefono|téléphone|teléfono)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b", re.I),
}
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.2
MIN_SCORE = 0.5
#: Characters of a bank account number, by the country code it begins with.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behind keep long digit runs linear; a match cannot begin inside a run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}")
_IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + r"\b")
              for n in {*ACCOUNT_LENGTHS.values()}}
_IBAN_REST_ELSEWHERE = re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NATIONAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{2,5}\)|0[0-9]{1,4})[ -][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walk from sign to sign, so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """The country tells where an account ends, as capitals or numbers that follow look like more of it."""
    end = 0
    for m in _IBAN_START.finditer(text):
        rest = _IBAN_REST.get(ACCOUNT_LENGTHS.get(m[1]), _IBAN_REST_ELSEWHERE).match(text, m.end())
        if rest and m.start() >= end:
            account = text[m.start() : rest.end()].replace(" ", "")
            if 15 <= len(account) <= 34 and mod_97(account):
                end = rest.end()
                yield m.start(), end


def _spans(text: str) -> Iterator[tuple[str, int, int, float]]:
    for start, end in _emails(text):
        yield "email", start, end, SCORES["email"]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span(), SCORES["ip"] - 0.1 * (not _public(m[0]))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if len(digits) <= 19 and luhn(digits):
            yield "card", *m.span(), SCORES["card"]
    phones = []
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            phones.append(m.span())
            yield "phone", *m.span(), SCORES["phone"]
    for m in _NATIONAL_PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15 and not any(a < m.end() and m.start() < b for a, b in phones):
            yield "phone", *m.span(), NATIONAL_PHONE_SCORE
    for start, end in _accounts(text):
        yield "iban", start, end, SCORES["iban"]


def _public(address: str) -> bool:
    try:
        return ipaddress.ip_address(address).is_global
    except ValueError:  # leading zeros
        return False


def find(text: str) -> list[tuple[str, int, int, float, bool]]:
    """(kind, start, end, score, plain) by kind and start, in code points; the end is exclusive."""
    found = []
    for kind, start, end, score in _spans(text):
        around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        plain = kind in PLAIN and score > NATIONAL_PHONE_SCORE
        score = min(1.0, score + CONTEXT_SCORE * bool(CONTEXT[kind].search(around)))
        if score >= MIN_SCORE:
            found.append((kind, start, end, round(score, 2), plain))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def detect(documents: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add array ``out`` to every row: structs of ``kind``, ``start``, ``end``, ``score`` and ``plain``
    (found by a plain pattern, without the help of context words).

    E-mail addresses, IP addresses, card numbers, phone numbers and bank accounts are found in the
    whole text. Numbers without a country prefix count as phones only beside a word such as "call".
    Null and empty texts have no spans; other columns stay and repeated rows are treated alike.
    """
    names = ("kind", "start", "end", "score", "plain")
    spans = with_result(documents, out, text, "spans array<struct<kind:string,start:int,end:int,score:double,plain:boolean>>",
                        lambda texts: (([dict(zip(names, s, strict=True)) for s in find(t)],) for t in texts))
    return spans.withColumn(out, F.col(f"{out}.spans"))


def mask(documents: DataFrame, text: str = "text") -> DataFrame:
    """Put ``[personal data]`` in place of every span found; a null text stays null."""

    def one(t):
        merged: list[list[int]] = []
        for _, start, end, *_ in sorted(find(t), key=lambda s: s[1:3]):
            if merged and start < merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        return (cut(t, merged, "[personal data]"),)

    left = free_name(documents, "left")
    masked = with_result(documents, left, text, "text string", lambda texts: map(one, texts))
    masked = masked.withColumn(left, F.when(F.col(text).isNotNull(), F.col(left)["text"]))
    return with_text(masked, text, left).drop(left)
