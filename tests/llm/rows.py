"""Documents made up for the tests, odd ones included."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "keep string, hits string, rate double, component_id long, score double, words string")


def documents(spark, texts, partitions=3):
    """One row per text (or ``(id, text)``), with further columns named like those the operators make."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en" if i is not None and i % 2 else None, f"host{(i or 0) % 3}", len(t or ""),
             "k", "h", 0.5, 1, 0.1, "w") for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def odd_texts():
    """Null, empty, blank, symbols only, repeated rows, a missing id and a very long text."""
    line = "The very same line stands in many documents."
    return [None, "", " \n\t\n", "$$$ ### 12", line, line, (4, line), (None, line), f"{line}\nand more", "é ß ñ",
            "word " * 50_000]


def random_texts(count, vocabulary="a bb ccc dd e", words=12, seed=1):
    draw = random.Random(seed)
    return [" ".join(draw.choices(vocabulary.split(), k=draw.randrange(words))) for _ in range(count)]
