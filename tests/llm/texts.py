"""Synthetic text generators and pure Python reference implementations of the operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from tests.comparison import create_df

# Column names that the operators use internally.
CLASHING_NAMES = "doc_rank text_hash place owner node row spans cut found verdict score length rank host size".split()
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_words(seed, n_words):
    """Random words, so that texts of different seeds have nothing in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuwéß", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def replace_random_words(words, seed, n_edits):
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return edited_words


def with_clashing_columns(df):
    """Add extra columns to check that operators tolerate name collisions and dotted names."""
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CLASHING_NAMES), "1 AS `dotted.name`"
    )


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (`doc_id`, `text`) rows and add clashing columns."""
    return with_clashing_columns(
        create_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def lower_ascii(text):
    return (text or "").translate(_TO_LOWER)


def shingles(text, n=5):
    words = re.findall(r"[^ \t-\r]+", lower_ascii(text))
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def is_similar(a, b, threshold=0.75):
    return bool(a) and len(a & b) >= threshold * len(a | b)


def connected_components(sets, threshold=0.75):
    """Return, for each set, the lowest index in its connected component of the Jaccard similarity graph."""
    roots = list(range(len(sets)))
    for i, current in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if (
                roots[i] != roots[j]
                and not current.isdisjoint(other)
                and is_similar(current, other, threshold)
            ):
                low, high = sorted([roots[i], roots[j]])
                roots = [low if root == high else root for root in roots]
    return roots
