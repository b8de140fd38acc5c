"""Small test corpora and assertion helpers. All texts are synthetic."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' temporary columns.
CLASHING_COLUMNS = [
    "doc",
    "variant",
    "start",
    "end",
    "row",
    "values",
    "tokens",
    "weight",
    "anchor",
    "_work_",
    "_work_doc",
    "a.b",
]


def generate_prose(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate lines of synthetic words with a realistic proportion of stop words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mir",
        "ten",
        "su",
        "bra",
        "é",
        "vol",
        "ni",
        "dor",
        "ash",
        "pe",
    ]
    words = [
        (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate passages, rows and IDs, and unusual characters."""
    passage = generate_prose(1, 110)
    return [
        (5, passage),
        (-3, generate_prose(2, 40) + "\n" + passage),
        (9, passage + "\n" + generate_prose(3, 70)),
        (10, None),
        (11, ""),
        (12, " \t\r\n\n "),
        (13, "one"),
        (14, generate_prose(4, 90)),
        (14, generate_prose(4, 90)),
        (15, generate_prose(5, 80)),
        (15, generate_prose(6, 80) + "\n" + generate_prose(5, 80)),
        (None, generate_prose(7, 75)),
        (None, generate_prose(8, 60) + "\n" + passage),
        (None, None),
        (16, generate_prose(9, 9000) + "\n" + passage + "\n" + generate_prose(9, 300)),
        (17, "x" * 20_000),
        (18, "ab " * 700),
        (19, "AB\tab\n" * 300),
        (20, "İstanbul ǅ 𝔘𝔫𝔦 \x00 no break line é 漢字 " * 9),
        (2**62, passage.upper()),
    ]


def colliding_rows(
    seed: int, vocabulary: list[str], count: int = 60, longest: int = 40
) -> list[tuple[int, str]]:
    """Generate random texts from a small ``vocabulary`` so that they have many overlapping matches."""
    rng = random.Random(seed)
    return [
        (doc_id, "".join(rng.choices(vocabulary, k=rng.randint(0, longest))))
        for doc_id in rng.sample(range(500), count)
    ]


def frame(spark, rows, clashing_columns=()):
    """Build a multi-partition documents DataFrame from (id, text) ``rows``, with some null languages and sources."""
    records = [
        (
            doc_id,
            text,
            [None, "en", "de"][len(text or "") % 3],
            [None, "web"][len(text or "") % 2],
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]
    docs = spark.createDataFrame(records, SCHEMA).coalesce(3)
    return docs.selectExpr("*", *(f"'theirs' AS `{name}`" for name in clashing_columns))


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    assert sorted((tuple(row) for row in actual), key=repr) == sorted(
        (tuple(row) for row in expected), key=repr
    )


def preserves_clashing_columns(rows, column_names) -> bool:
    """Return whether the clashing columns still hold their original values."""
    return all(row[name] == "theirs" for row in rows for name in column_names)
