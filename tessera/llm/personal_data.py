"""Find personal data in documents and cover it.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
address schemes and words that announce an identifier. A small parser for each
kind then reads outwards from the anchor, and checks what it has read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import annotate

KINDS = ("email", "ip", "card", "phone", "address", "account")
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "acct", "iban", "passport", "ssn", "customer", "token", "api_key", "password", "secret")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"(?:[^\s/@<>\"']*@)?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"']*)?")
# What may stand between a cue and its number, and the number: each part of it holds a digit.
_ANNOUNCED = re.compile(r"((?:[ _-](?:number|no|nr|id|key)\b\.?)?)[ \t]{0,3}([:=#]?)[ \t]{0,3}[\"']?")
_NUMBER = re.compile(r"(?=[A-Za-z]*[/_-]?[0-9])[A-Za-z0-9]+(?:[/_-][A-Z0-9]+)*")
_NUMBER_IN_GROUPS = re.compile(r"(?=[A-Za-z]*[/_-]?[0-9])[A-Za-z0-9]+(?:[ /_-]?[A-Z0-9]*[0-9][A-Z0-9]*)*")
_GROUP = re.compile(r"[A-Za-z0-9]+")

Span = tuple[str, int, int]


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for character in "@+0123456789":
        automaton.add_word(character, ("digit" if character.isdigit() else character, 1))
    for scheme in SCHEMES:
        for form in (scheme, scheme.upper()):
            automaton.add_word(form, ("scheme", len(form)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_iban(account: str) -> bool:
    """Whether an international account number has the length and check digits of one."""
    if not 15 <= len(account) <= 34 or not account[:2].isalpha() or not account[2:4].isdigit():
        return False
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _account(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """The number that a cue ending at ``at`` announces.

    It follows at once or after a separator; only a separator, or a word such as
    "number", may announce one written in groups.
    """
    said = _ANNOUNCED.match(text, at)
    match = (_NUMBER_IN_GROUPS if said[1] or said[2] else _NUMBER).match(text, said.end())
    if said.end() == at or not match:
        return None
    if cue == "iban":
        groups = [(g.end(), g[0]) for g in _GROUP.finditer(match[0])]
        for n in range(len(groups), 0, -1):  # what follows an account number may look like a part of it
            if passes_iban("".join(part for _, part in groups[:n])):
                return match.start(), match.start() + groups[n - 1][0]
        return None
    return match.span() if len(match[0]) >= 6 and _count_digits(match[0]) >= 4 else None


def _count_digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """Personal data in a text as (kind, start, end) in characters, by kind and start."""
    return sorted(_expand(text, anchors), key=lambda span: (KINDS.index(span[0]), span[1]))


def _expand(text: str, anchors: ahocorasick.Automaton) -> Iterator[Span]:
    # where the search of each kind goes on: its matches don't overlap
    after = dict.fromkeys(KINDS, 0)
    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= after["card"]:
                if match := _CARD.match(text, at):
                    after["card"] = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        yield "card", at, match.end()
            if at >= after["ip"]:
                match = _IP.match(text, at)
                after["ip"] = (match or _DIGITS.match(text, at)).end()
                if match and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
                    yield "ip", at, match.end()
        elif anchor == "@":
            start = at
            while start > after["email"] and _LOCAL.match(text, start - 1):
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                after["email"] = match.end()
                yield "email", start, match.end()
        elif anchor == "+":
            if at >= after["phone"] and (match := _PHONE.match(text, at)):
                after["phone"] = match.end()
                if 9 <= _count_digits(match[0]) <= 15:
                    yield "phone", at, match.end()
        elif at and text[at - 1].isalnum() or at < after["account" if anchor == "cue" else "address"]:
            continue  # inside a word, or already taken
        elif anchor == "scheme":
            if match := _ADDRESS.match(text, last + 1):
                end = match.end() - len(match[0]) + len(match[0].rstrip(".,;:!?)'"))
                after["address"] = end
                yield "address", at, end
        elif found := _account(text, text[at:last + 1].lower(), last + 1):
            after["account"] = found[1]
            yield "account", *found


def cover(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans by the first one's."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


SPANS = T.StructType([T.StructField("spans", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
])))])


def personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Personal data in whole documents.

    Returns the struct ``row`` with the columns ``keep`` and ``spans``: an
    array of kind, start and end (in characters, exclusive), ordered by kind as
    in ``KINDS``, then start. Spans of one kind don't overlap. Null and empty
    texts have none.
    """

    def begin():
        anchors = _anchors()
        kind = SPANS["spans"].dataType.elementType

        def compute(texts: pa.Array) -> list[pa.Array]:
            arrow = pa.list_(pa.struct([(f.name, pa.string() if f.name == "kind" else pa.int64()) for f in kind]))
            found = [[dict(zip(kind.names, s)) for s in find_spans(t, anchors)] if t else [] for t in texts.to_pylist()]
            return [pa.array(found, arrow)]

        return compute

    return annotate(docs, keep, text, begin, SPANS)


def cover_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""

    def begin():
        anchors = _anchors()
        return lambda texts: [pa.array([cover(t, find_spans(t, anchors)) if t else t for t in texts.to_pylist()], pa.string())]

    covered = annotate(docs, [name for name in docs.columns if name != text], text, begin, T.StructType([T.StructField("covered", T.StringType())]))
    return covered.select(*((F.col("covered") if name == text else F.col("row")[name]).alias(name) for name in docs.columns))
