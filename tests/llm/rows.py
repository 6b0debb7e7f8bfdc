"""Small documents made up for these tests: nulls, empty and long texts, ties and repeated rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, measures string, copies int"


def words(seed: int, n: int, kinds: int = 400) -> str:
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    vocabulary = ["".join(random.Random(k).choices(letters, k=2 + k % 7)) for k in range(kinds)]
    return " ".join(rng.choices(vocabulary, k=n))


def odd_documents() -> list[tuple]:
    """Rows with every awkward value; two columns clash with names that operators add."""
    texts = [
        None,
        "",
        "   \n\t ",
        "one",
        "two words",
        "é",
        "\x00   \U0001f600 mixed",
        words(1, 60),
        words(1, 60),
        words(1, 30) + " changed " + words(1, 60)[len(words(1, 30)) + 1 :],
        words(2, 5000),
        "+" * 3000,
        "7" * 5000,
        words(3, 40) + "\n" + words(3, 40),
    ]
    rows = [(k, t, "aa" if k % 2 else None, ["s1", "s2", None][k % 3], 1, "mine", 9) for k, t in enumerate(texts)]
    return [*rows, rows[7], rows[0], (None, words(4, 30), "bb", "s1", None, None, None)]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def simple(spark, texts: list[str | None], sources: list[str] | None = None):
    sources = sources or ["s"] * len(texts)
    return frame(spark, [(k, t, None, s, 0, "", 0) for k, (t, s) in enumerate(zip(texts, sources, strict=True))])
