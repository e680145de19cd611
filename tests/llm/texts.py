"""Synthetic text generators and pure-Python reference implementations of text operations."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th er in an re ing ed ou ly wh".split(),
    "de": "sch ung keit ver ei ü ch zu pf ge".split(),
    "fr": "eau é que oi ment aux elle ç ier le".split(),
}


def prose(seed: object, words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words with one to three syllables each."""
    rng = random.Random(f"{seed} {lang}")
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )
    return "".join(
        token + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for token in tokens
    )


def make_low_quality_text(seed: int) -> str:
    """Generate low-quality text with excessive symbols, all caps or a repeated phrase."""
    words = prose(seed).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 40)][
        seed % 3
    ]


def edited(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by unique tokens."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = f"new-{seed}-{index}"
    return " ".join(words)


def shingles(text: str | None, width: int = 5) -> Counter:
    """Count lowercase word shingles. A text with fewer than ``width`` words yields one shingle."""
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.coalesce(partitions)


EDGE_CASE_ROWS = [
    (0, None, None, None),
    (1, "", "en", ""),
    (2, " \t\r\n\x0b\x0c", "en", "a"),
    (3, "12 + 34 = 46", "de", None),
    (4, "Word", None, "a"),
    (
        5,
        "Ünï cöde \x00 İstanbul 漢字漢字漢字漢字 😀 <|endoftext|>  it's\n\n  é é  x ",
        "fr",
        "b",
    ),
    (6, prose("long", 40_000), "en", "a"),
    (7, "x" * 30_000, "en", "b"),
    (8, prose("tied"), "en", "a"),
    (9, prose("tied"), "en", "b"),
    (10, prose("repeated", lang="de"), "de", "a"),
    (10, prose("repeated", lang="de"), "de", "a"),
    (10, prose("same id"), "en", "a"),
    (None, prose("tied"), "en", "a"),
    (None, prose("no id", lang="fr"), "fr", None),
    (-(2**63), prose("least"), "en", "a"),
    (2**63 - 1, prose("greatest"), "en", "a"),
]

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row row_id hash word bits key node group slice place label domain score kept keep_id rate"
    " copies shard slot block order start size length piece sketch fingerprint lang_pred verdict"
    " pattern address day Offset dotted.name"
).split()
