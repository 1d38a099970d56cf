"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import periodic_runs as module
from tessera.llm.periodic_runs import periodic_runs, tiles_of, without_repeats


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every stretch that repeats with a period, tried period by period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def repeating(rng: random.Random) -> str:
    """A made-up text of random words with looping parts, some next to each other."""
    words: list[str] = []
    for _ in range(rng.randrange(1, 6)):
        words += [rng.choice("abcdefgh") for _ in range(rng.randrange(12))]
        loop = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 40))]
        length = rng.randrange(7 * len(loop) + 1)
        words += (loop * 7)[:length]
    return " ".join(words)


def check(spark, texts: list[str | None]) -> None:
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "runs long, text string, row int").repartition(3)
    got = {r["runs"]: r for r in periodic_runs(docs, ["row", "runs"]).toDF("row", "runs", "found", "collapsed").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].found] == want, text
        gone = {j for start, length, q in want for j in range(start + q, start + length)}
        collapsed = " ".join(w.decode() for j, w in enumerate(words) if j not in gone)
        assert got[i].collapsed == (collapsed if want else None)


def test_runs_match_a_plain_search(spark):
    rng = random.Random(5)
    check(spark, [repeating(rng) for _ in range(300)] + [None, "", " \n ", "a", "a a a a a", "a a a a a a", "é é é é é é é"] * 2)


def test_long_runs_are_joined_from_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(module, "TILES_BYTES", 64)
    loop = " ".join(f"w{i * i % 61}" for i in range(37))
    check(spark, ["x " * 3000 + "end", f"start {' '.join([loop] * 9)} end", "a b " * 700 + "a a " * 200, "y " * 5000])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60))
def test_tiles_cover_every_run(words):
    tiles = list(tiles_of([b"other words", b" ".join(words)]))
    for start, length, q in plain_runs(words):
        borders = [border + 3 * octave * i for _, octave, _, border, n, _ in tiles for i in range(n) if octave <= q < 2 * octave]
        assert any(start <= b < start + length - q for b in borders)


@pytest.mark.parametrize("text, runs, want", [
    (b"a b a b a b a b c", [{"start": 0, "length": 8, "period": 2}], b"a b c"), (b" x \n y", [], b"x y"), (b"", [], b"")])
def test_repeats_are_dropped(text, runs, want):
    assert without_repeats(text, runs) == want
