"""Small made-up documents for the tests: random words, copies, and rows that data should not have."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, start string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int, letters: str = "abcdefg") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))


def rows(texts: list) -> list[tuple]:
    """A row per text, with ids from 0 and further columns whose names operators use themselves."""
    return [(k, t, "aa", None if k % 3 else "web", len(t or ""), "clash", None) for k, t in enumerate(texts)]


def documents(spark, texts: list):
    return spark.createDataFrame(rows(texts), SCHEMA)


ODD = [None, "", " \n\t ", "one", "One", "two words", "!!! ???", "é" * 3, "x" * 50_000, " ", "a b"]


def blank_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
