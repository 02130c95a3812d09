import random
import re

from tessera.llm.personal_data import KINDS, _anchors, cover, cover_personal_data, find_spans, passes_luhn, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    """The first four kinds as patterns over the whole text find them."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(part) <= 255 for part in match[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                yield kind, *match.span()


def test_anchors_find_what_patterns_find():
    rng, anchors = random.Random(1), _anchors()
    for alphabet in ("0123456789.- @+", "ab1.@-+% é", "12.5@a", "+1 ()-.9", "4 -0"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 30)))
            assert [s for s in find_spans(text, anchors) if s[0] in KINDS[:4]] == list(by_pattern(text)), text


def test_covers_addresses_and_accounts():
    # made-up credentials and numbers
    text = "See https://joe:pw@ex.org/a?b=1). IBAN: DE89 3704 0044 0532 0130 00, token = \"9b0b3c6a43eb78aa\" account of 2 people."
    assert cover(text, find_spans(text, _anchors())) == 'See [address]). IBAN: [account], token = "[account]" account of 2 people.'


def test_leaves_harmless_words_alone():
    anchors = _anchors()
    for text in (
        "on account of 2023 floods", "the customer in 2019 paid", "customer 2019 BMW 320", "secret of 1984 and 2001", "a token 2020 figure",
        "IBAN: DE88 3704 0044 0532 0130 00", "accounting 123456 entries", "account: In 2023 and 2024",
    ):
        assert find_spans(text, anchors) == [], text
    # made-up numbers
    for text, number in {
        "customer no. 4711-0815 paid": "4711-0815", "Account #12 3456 789 is": "12 3456 789", "passport C01X00T478": "C01X00T478",
        "IBAN DE89370400440532013000 BIC": "DE89370400440532013000", "iban: GB82 WEST 1234 5698 7654 32 X1": None,
    }.items():
        assert [text[i:j] for kind, i, j in find_spans(text, anchors) if kind == "account"] == ([number] if number else []), text


def test_odd_documents(spark, odd_docs):
    assert all(r.spans == [] for r in personal_data(odd_docs, ["doc_id"]).collect())
    covered = cover_personal_data(odd_docs)
    assert covered.columns == odd_docs.columns and covered.exceptAll(odd_docs).isEmpty()
    zeros = "0" * 5000
    assert find_spans(f"{zeros}1.2.3.4 {zeros}", _anchors()) == [("ip", 0, 5007)]
    one = spark.createDataFrame([("mail a@b.de",)], "text string")
    assert cover_personal_data(one).first().text == "mail [email]"
