"""Small test corpora. All words and texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from stopwise.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "row",
    "group",
    "role",
    "key",
    "start",
    "removed",
    "carried",
    "component_id",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Zwölf Äpfel für\x0bÅsa 漢字 🙂",
    "nul\x00 byte\x00\x00 ",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


class TextGenerator:
    """Generates random text with a Zipf-like word frequency distribution."""

    def __init__(self, seed, n_words=3000):
        self.random = random.Random(seed)
        syllables = [a + b for a in "bdfgklmnprstvñ" for b in "aeiouéü"]
        vocab_rng = random.Random(0)
        self.vocabulary = [
            "".join(vocab_rng.choices(syllables, k=vocab_rng.randint(1, 5)))
            for _ in range(n_words)
        ]
        self.weights = [1 / (rank + 3) for rank in range(n_words)]

    def words(self, count):
        return self.random.choices(self.vocabulary, self.weights, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, n_edits):
        """Apply `n_edits` random word insertions, deletions or substitutions to the text."""
        words = text.split()
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            n_deleted, n_inserted = self.random.choice([(0, 1), (1, 0), (1, 1)])
            words[pos : pos + n_deleted] = [
                f"x{self.random.randrange(10**9)}"
            ] * n_inserted
        return " ".join(words)


def make_repetitive_documents(seed=1):
    """Return shuffled documents with duplicates, shared passages, periodic text and edge cases."""
    text_gen = TextGenerator(seed)
    passage = text_gen.text(70)
    line = text_gen.text(12)
    texts = [text_gen.text(text_gen.random.randint(5, 200)) for _ in range(40)]
    texts += texts[:5] + [text_gen.edited(text, 2) for text in texts[5:20]]
    texts += [
        f"{text_gen.text(30)}\n{passage}\n\n{text_gen.text(9)}" for _ in range(25)
    ]
    texts += [f"{text_gen.text(25)} {line} {text_gen.text(25)}" for _ in range(40)]
    texts += [passage] * 30 + [
        passage.replace(" ", " \t"),
        f"{text_gen.text(3)} {passage} ",
    ]
    texts += [
        "a" * 100,
        "a" * 101,
        "b" * 99,
        "ab " * 900,
        "é" * 400,
        f"{text_gen.text(27)} " * 9,
    ]
    texts += [f"{text_gen.text(15_000)} {passage}", *EDGE_CASE_TEXTS]
    ids = text_gen.random.sample(range(-50, 10**12), len(texts))
    rows = list(zip(ids, texts))
    rows += [rows[30], rows[-1]]
    text_gen.random.shuffle(rows)
    return rows


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame with conflicting column names, adding a null-ID row if it is non-empty."""
    df = create_literal_df(
        spark, DOCUMENT_SCHEMA, [*rows, (None, "a row without an id")] if rows else []
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
    ).repartition(n_partitions)
