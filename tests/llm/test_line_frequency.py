"""Quality rules against plain Python counts, and common lines of made-up sites."""

import random
import re
from collections import Counter

from flickfactor.llm.line_frequency import COUNTS, rate_documents, text_counts, without_common_lines

draw = random.Random(8)
WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + n for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for n in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_within_a_text(spark):
    texts = [None, "", "\n \n", "a\na\n a\n\na", "# é* <日本>\r\nb|b", "\n", "a a a a", "x" * 5000]
    texts += ["".join(draw.choice(["a", "b", "é", " ", "  ", "\n", "\t", "#", "c "]) for _ in range(draw.randint(1, 300))) for _ in range(200)]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id int, text string, n_words int")
    rows = {row["doc_id"]: row for row in text_counts(docs).collect()}
    assert [tuple(rows[k][name] for name in COUNTS) for k in range(len(texts))] == [plain_counts(text) for text in texts]


def site(spark):
    """Sixty documents of a made-up site with a menu, three of which say little else; another site says the menu once."""
    menu = " ".join(f"entry{k}" for k in range(40))
    story = lambda k, n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    rows = [(k, f"{menu} Page {k % 10}\n{story(k, 20 if k < 3 else 80)}", "news") for k in range(60)]
    rows += [(60, f"{menu} Page 1\n{story(60, 20)}", "blog"), (61, None, None), (62, "", "news"), (62, story(62, 60), "news")]
    return menu, spark.createDataFrame(rows, "doc_id int, text string, source string")


def test_depleted_documents_are_rejected(spark):
    _, docs = site(spark)
    rows = rate_documents(docs).collect()
    assert len(rows) == docs.count()
    assert {row["doc_id"] for row in rows if not row["base_failed"] and not row["kept"]} == {0, 1, 2}
    assert {row["n_common_words"] for row in rows if row["doc_id"] < 60} == {42}
    assert sorted(row["kept"] for row in rows if row["doc_id"] == 62) == [False, True]
    assert rate_documents(docs.limit(0)).count() == 0


def test_common_lines_are_removed(spark):
    menu, docs = site(spark)
    rows = {(row["doc_id"], bool(row["text"])): row["text"] for row in without_common_lines(docs).collect()}
    before = {(row["doc_id"], bool(row["text"])): row["text"] for row in docs.collect()}
    assert rows[60, True] == before[60, True] and rows[61, False] is None and rows[62, False] == ""
    assert all(rows[k, True] == before[k, True].split("\n")[1] for k in range(60))
