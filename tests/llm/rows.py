"""Small document tables for the corpus tests. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, perplexity string"


def words(seed: int, count: int) -> str:
    """Made-up prose: sentences of words drawn from a small vocabulary."""
    draw = random.Random(seed)
    vocabulary = [a + b for a in ("ba", "ko", "ri", "tel", "sun", "mor", "ven", "al") for b in ("ta", "ri", "no", "len", "ke", "s", "dor", "im")]
    text = [draw.choice(vocabulary) for _ in range(count)]
    for i in range(0, count, 9):
        text[i] = text[i].capitalize()
        if i:
            text[i - 1] += "."
    return " ".join(text)


def documents(spark, texts):
    """A table of (id, text) pairs, with a column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, "kept") for i, t in texts], SCHEMA)


#: Nulls, empty and white texts, repeated rows, a null id, a very long word and characters of every width.
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, words(1, 60)), (4, words(1, 60)), (5, words(1, 60).replace(" ", "\n")), (6, words(2, 400)),
    (None, words(3, 30)), (None, None), (7, "x" * 5000), (8, "é 中文 \U0001f600 a b"), (9, "one"), (9, "two words"), (10, "One"),
]
