import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_words long, size long, row string"


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: copies, near copies, shared and repeated passages,
    empty and very long texts, odd characters."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(160), prose(60)
    texts = ["", None, " \n\t ", "one", "One two", "a" * 3000, "ab " * 900, base, base, base.upper(), passage, base + " " + passage, passage + "\n" + prose(80) + " " + passage]
    for _ in range(12):
        near = base.split(" ")
        for _ in range(pick.randint(1, 3)):
            near[pick.randrange(len(near))] = word()
        texts.append(" ".join(near))
    texts += [prose(20_000), "é́ x''tis don't <|endoftext|>. A$$$ 日本語\x85\x1c " * 40, prose(70) + "\n" + prose(5) + "\n\n" + prose(5) + "\r\n"]
    return dict(enumerate(texts, start=3))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as a table with column names that the operations use too."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", 1, None, "x") for i, text in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
