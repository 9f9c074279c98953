"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "content",
    "kept",
    "score",
    "count",
    "removed",
    "version",
    "start",
    "domain",
    "label",
    "a.b",
)


def words(text):
    return WORD_PATTERN.findall(text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(_TO_LOWER))


class TextGenerator:
    """Generates synthetic text from a random vocabulary with a skewed word frequency distribution."""

    def __init__(
        self, seed=0, alphabet="abcdefghijklmnopqrstuvwxyzéß", vocabulary=5000
    ):
        self.random = rng = random.Random(seed)
        self.vocabulary = [
            "".join(rng.choices(alphabet, k=rng.randint(2, 9)))
            for _ in range(vocabulary)
        ]

    def words(self, num_words):
        return [
            self.vocabulary[int(len(self.vocabulary) * self.random.random() ** 3)]
            for _ in range(num_words)
        ]

    def line(self, num_words):
        return " ".join(self.words(num_words)) + "."

    def text(self, num_lines, words_per_line=30):
        return "\n".join(self.line(words_per_line) for _ in range(num_lines))

    def edited(self, text, num_edits):
        """Return ``text`` with ``num_edits`` of its words replaced at random."""
        tokens = text.split(" ")
        for position in self.random.sample(range(len(tokens)), num_edits):
            tokens[position] = self.random.choice(self.vocabulary)
        return " ".join(tokens)

    def junk(self, kind):
        """Return a low-quality line: all caps, symbol-heavy or menu-like, depending on ``kind``."""
        tokens = self.words(40)
        return [
            " ".join(f"{word.upper()}!!" for word in tokens),
            "### ".join(tokens),
            " | ".join(tokens),
        ][kind % 3]


def make_edge_case_rows(first_id=9000):
    """Return rows covering null, empty, blank, non-ASCII and very long texts, duplicates, and negative and null IDs."""
    generator = TextGenerator(99)
    duplicate_text = generator.text(3)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "İ ǅ 𝒳😀 日本語 x\x00y  ",
        "x" * 3000,
    ]
    return [
        *enumerate([*texts, generator.text(300, 300)], first_id),
        (first_id + 50, duplicate_text),
        (first_id + 50, duplicate_text),
        (-7, generator.text(2)),
        (None, duplicate_text),
        (None, None),
    ]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame from ``rows``, with extra columns whose names collide with internal ones."""
    conflicting_exprs = [f"'unrelated' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return make_df(spark, schema, rows).selectExpr("*", *conflicting_exprs).coalesce(3)
