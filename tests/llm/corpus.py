"""Synthetic text and the edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo ñu é".split()
# Column names that the operators also use, for testing name collisions.
CLASHING_COLUMNS = """found score label draw weight bucket block start end slot line lane document pool
    content spans shard rank kept class_id file directory license amount query share""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([" "] * 12 + [".\n"])
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those used by the operators."""
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in (*CLASHING_COLUMNS, "a.b"))
    )


VERY_LONG_TEXT = generate_text(7001, 60_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "x"),
    (9005, "日本語 テキスト 🙂🙂🙂 é \x00   İß"),
    (9006, VERY_LONG_TEXT),
    (9007, "y" * 70_000),
    (9008, "la " * 3_000),
    (9009, generate_text(7002, 40)),
    (9009, generate_text(7002, 40)),
    (None, generate_text(7003, 40)),
    (-(2**63), generate_text(7004, 40)),
]
