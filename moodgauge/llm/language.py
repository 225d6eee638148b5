"""Language identification by cross-parsing texts against suffix automata of labelled text."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.operators.topk import top_k_per_group

# Bounds of what is learned of each language: texts drawn, and letters taken of them in all.
SAMPLE_TEXTS = 200
SAMPLE_LETTERS = 24_000
# Letters in a row by which repeated text is recognised.
RUN = 20
UNDETERMINED = "und"
# Letters of a text that are parsed side by side, and letters parsed at once.
SEGMENT = 256
STRETCH = 1 << 22


def learn_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS, letters: int = SAMPLE_LETTERS) -> dict[str, str]:
    """Sample text of each language in ``labelled`` (``text``, ``lang``).

    At most ``texts`` distinct texts per language, drawn by their hash, and of
    them at most ``letters`` letters and gaps.  Each text gives one snippet that
    starts anywhere in it, also by its hash.  A snippet that mostly repeats
    earlier ones is left out, and the others share ``letters`` evenly.  Only this
    bounded sample comes to the driver.  Rows with a null text or language
    teach nothing.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    drawn = top_k_per_group(rows.select("lang", "draw").distinct(), ["lang"], [F.col("draw")], texts, "draw").drop("rank")
    # At most ``texts`` narrow rows per language.
    chosen = rows.join(F.broadcast(drawn), ["lang", "draw"], "left_semi").dropDuplicates(["lang", "draw"])
    # More than an even share, as short texts leave some of theirs to others.
    each = letters // max(1, texts // 4)
    written = chosen.select("lang", "draw", F.regexp_replace("text", r"\P{L}+", " ").alias("text"))
    start = F.pmod("draw", F.greatest(F.char_length("text") - each, F.lit(0)) + 1).cast("int") + 1
    snippets: dict[str, list[str]] = {}
    for lang, _, text in sorted(written.select("lang", "draw", F.substring("text", start, F.lit(each))).collect()):
        snippets.setdefault(lang, []).append(_plain(text)[:each])
    sample = {lang: _even_shares(_without_repeats(found), letters) for lang, found in snippets.items()}
    return {lang: text for lang, text in sample.items() if text}


def _without_repeats(snippets: list[str]) -> list[str]:
    """The snippets of which at least half the runs of letters are new."""
    seen: set[str] = set()
    fresh = []
    for text in filter(None, snippets):
        runs = {text[i : i + RUN] for i in range(max(1, len(text) - RUN + 1))}
        if 2 * len(runs & seen) <= len(runs):
            fresh.append(text)
        seen |= runs
    return fresh


def _even_shares(snippets: list[str], letters: int) -> str:
    """The snippets in one text of at most ``letters``, the longest cut to equal lengths."""
    parts: list[str] = []
    left = letters
    for i, text in enumerate(sorted(snippets, key=len)):
        parts.append(text[: max(0, left // (len(snippets) - i) - 1)])
        left -= len(parts[-1]) + 1
    return " ".join(parts).strip()


def language_finder(sample: dict[str, str]) -> Callable[[Column | str], Column]:
    """A function that gives the language of a text column, as a struct of ``lang_pred`` and ``score``.

    Each whole text is cut greedily into the longest phrases that occur in a
    language's sample; phrases end after every 256 letters at the latest, where
    parts of a text that are parsed side by side meet.  The language that needs the fewest bits of phrases per
    letter wins, on a tie the first by name.  ``score`` is the share of bits
    that it saves against the runner-up.  A text that is null or has no letter
    is ``und`` with score 0, and so is every text if nothing was learned.
    """
    key = tuple(sample.items())

    @F.pandas_udf("lang_pred string, score double")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang_pred", "score"), _parser(key).identify(texts), strict=True)))

    # Else Spark would parse every text once for a filter and once more for the result.
    find = find.asNondeterministic()
    return lambda text: find(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _plain(text: str) -> str:
    """Lower case, with each run of other characters than letters as one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


@lru_cache(maxsize=1)
def _parser(sample: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(sample))


class CrossParser:
    """Counts the phrases that texts need in each language's sample."""

    def __init__(self, sample: dict[str, str]):
        self.langs = list(sample)
        letters = sorted({c for text in sample.values() for c in text if c != " "})
        # Code 0 is a gap between words; the last code stands for letters that no sample has.
        self.unknown = len(letters) + 1
        self.codes = np.array([self.unknown * chr(i).isalpha() for i in range(0x110000)], np.uint16)
        for i, c in enumerate(letters, 1):
            self.codes[ord(c)] = i
        self.steps = [parse_table([int(self.codes[ord(c)]) * (c != " ") for c in text], self.unknown + 1) for text in sample.values()]
        self.bits = np.array([math.log2(len(text) + 1) for text in sample.values()])

    def identify(self, texts: pd.Series) -> tuple[list[str], list[float]]:
        """Language and score of each UTF-8 text."""
        phrases, letters = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        held, size = [], 0
        for i, text in enumerate(texts):
            text = (text or b"").decode("utf-8", "replace")
            for at in range(0, len(text), STRETCH):
                held.append((i, self._coded(text[at : at + STRETCH])))
                size += len(held[-1][1])
                if size > STRETCH:
                    self._count(held, phrases, letters)
                    held, size = [], 0
        self._count(held, phrases, letters)
        if not self.langs:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        cost = phrases * self.bits
        order = np.sort(cost, axis=1)
        rest = order[:, 1] if len(self.langs) > 1 else order[:, 0]
        scores = np.where(letters > 0, 1 - order[:, 0] / np.maximum(rest, 1e-9), 0.0)
        best = cost.argmin(axis=1)
        return [self.langs[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)], scores.tolist()

    def _coded(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        return codes[(codes > 0) | (np.append(0, codes[:-1]) > 0)]

    def _count(self, held: list[tuple[int, np.ndarray]], phrases: np.ndarray, letters: np.ndarray) -> None:
        """Add each text's phrases and letters; all segments of all texts advance together, letter by letter."""
        owners, starts, lengths, at = [], [], [], 0
        for i, codes in held:
            letters[i] += np.count_nonzero(codes)
            begins = np.arange(0, len(codes), SEGMENT)
            owners.append(np.full(len(begins), i))
            starts.append(begins + at)
            lengths.append(np.minimum(SEGMENT, len(codes) - begins))
            at += len(codes)
        if not at or not self.langs:
            return
        length = np.concatenate(lengths)
        order = np.argsort(-length, kind="stable")
        start, length, owner = np.concatenate(starts)[order], length[order], np.concatenate(owners)[order]
        codes = np.concatenate([c for _, c in held])
        active = np.searchsorted(-length, -np.arange(SEGMENT), side="left")
        columns = [codes[start[:n] + t].astype(np.int32) for t, n in enumerate(active) if n]
        for k, (offsets, owners, targets, fresh) in enumerate(self.steps):
            state, count = np.zeros(len(start), np.int32), np.ones(len(start), np.int32)
            for column in columns:
                n = len(column)
                entry = offsets[state[:n]] + column
                goes_on = owners[entry] == state[:n]
                count[:n] += ~goes_on
                state[:n] = np.where(goes_on, targets[entry], fresh[column])
            phrases[:, k] += np.bincount(owner, count, len(phrases))


def parse_table(text: list[int], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text's suffix automaton as tables of steps for greedy parsing.

    Returns ``offsets``, ``owners``, ``targets`` and ``fresh``.  The steps of all
    states share one table, at most three per letter of the text, so it stays
    small for large alphabets.  If the entry at a state's offset plus a letter
    is owned by the state, its target is the next state.  Otherwise no phrase of
    the text goes on with that letter, and a new one begins in the state that
    ``fresh`` has for the letter.
    """
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for letter in text:
        new, p = len(moves), last
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while p >= 0 and letter not in moves[p]:
            moves[p][letter] = new
            p = link[p]
        if p >= 0:
            q = moves[p][letter]
            if longest[q] > longest[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(letter) == q:
                    moves[p][letter] = copy
                    p = link[p]
            else:
                link[new] = q
        last = new
    # States with several steps look for a place where all of them are free, or go to the end.
    draw, end = np.random.default_rng(0), 2 * width
    taken = np.zeros(8 * width + 4 * len(moves), bool)
    offsets = np.zeros(len(moves), np.int32)
    for state in sorted((s for s in range(len(moves)) if len(moves[s]) > 1), key=lambda s: -len(moves[s])):
        letters = np.fromiter(moves[state], np.int64, len(moves[state]))
        tries = draw.integers(0, end, 32)
        fitting = np.flatnonzero(~taken[tries[:, None] + letters].any(axis=1))
        at = int(tries[fitting[0]]) if len(fitting) else end
        end = max(end, at + int(letters.max()) + 1)
        if end + 2 * width >= len(taken):
            taken = np.append(taken, np.zeros_like(taken))
        taken[at + letters] = True
        offsets[state] = at
    # States with one step fill the gaps.
    single = [s for s in range(len(moves)) if len(moves[s]) == 1]
    letters = np.array([next(iter(moves[s])) for s in single], np.int64)
    gaps = np.flatnonzero(~np.append(taken, np.zeros(len(single), bool))[width:])[: len(single)] + width
    offsets[single] = gaps - letters
    size = max(end, int(gaps.max(initial=0)) + 1, int(offsets.max()) + 1) + width
    owners, targets, fresh = np.full(size, -1, np.int32), np.zeros(size, np.int32), np.zeros(width, np.int32)
    for state, out in enumerate(moves):
        for letter, to in out.items():
            owners[offsets[state] + letter], targets[offsets[state] + letter] = state, to
    for letter, to in moves[0].items():
        fresh[letter] = to
    return offsets, owners, targets, fresh
