import re
import string

import pytest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts with what real ones hold at the edges
ODD_TEXTS = [None, "", " \n\t", "one", "One two THREE", "é漢字 ẞ😀 ", "a\x00b  c", "word " * 3000, "x" * 20000]


@pytest.fixture
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, repeated ids, and columns named as the operators name theirs."""
    rows = [(i if i != 5 else None, text, "row", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:6] + [(1, "another text", "row", 7)], "doc_id bigint, text string, row string, score bigint")


def plain_words(text):
    return WORD.findall((text or "").translate(LOWER))
