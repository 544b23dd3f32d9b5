"""Helpers for building small synthetic test corpora."""

import random
import re

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "nul\x00byte and no-break\u00a0space, line\u2028separator, \x1c and \x85",
    "ΟΔΟΣ İstanbul ǅ e\u0301 J\u030c ﬁ 𝒜𝓈𝓉𝓇𝒶𝓁 🙂🙂 漢字",
    "x" * 3000,
    "la " * 400,
]

_SYLLABLES = [
    "an",
    "ble",
    "cion",
    "der",
    "en",
    "ing",
    "lé",
    "mor",
    "ou",
    "ra",
    "sh",
    "the",
    "ü",
    "ver",
    "wh",
]


def generate_words(rng, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng, count):
    """Generate `count` words of text with random punctuation and line breaks."""
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in generate_words(rng, count)
    )


def junk(rng, count):
    """Generate low-quality text using one of four corruption patterns."""
    words = generate_words(rng, count)
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(word for word in words[: count // 20 + 1] for _ in range(20)),
        ]
    )


def generate_labelled_texts(count, seed=0):
    """Generate (text, quality) pairs, about 25% of which are low quality."""
    rng = random.Random(seed)
    quality_labels = [int(rng.random() > 0.25) for _ in range(count)]
    return [
        ((prose if label else junk)(rng, rng.randint(60, 400)), label)
        for label in quality_labels
    ]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark, rows):
    """Create a DataFrame from texts (assigned IDs from 0), (doc_id, text) tuples or (doc_id, text, source) tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(
        spark,
        [dict(zip(["doc_id", "text", "source"], row)) for row in rows_with_ids],
        DOCUMENTS_SCHEMA,
    ).repartition(3)


def labels(spark, pairs):
    return make_df(
        spark,
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs],
        LABELS_SCHEMA,
    )


def with_conflicting_columns(docs):
    """Add columns to `docs` whose names collide with the operators' internal columns."""
    column_names = """
        _words _WINDOWS _hashes _size _plan _mix _cleaned _owner __words _lookup_source batch block count digest good
        group key label row shard size score weight"""
    return docs.selectExpr(
        "*", *[f"'own' AS `{name}`" for name in [*column_names.split(), "dotted.name"]]
    )
