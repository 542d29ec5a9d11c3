"""Small tables for the training-data operators."""

from __future__ import annotations

import random

import pytest

from keelson.operators.stage import Stager

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def stage(tmp_dir):
    return Stager(tmp_dir)


def prose(seed: int, words: int) -> str:
    """Made-up words, for the test only."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(words))


def rows(texts: list[str | None]) -> list[tuple]:
    """Documents with the given texts; ids count from 1, and some other columns are NULL."""
    return [(i + 1, t, None if i % 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts)]
