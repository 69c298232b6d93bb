"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter adds at most one letter to a word and
takes away at most one, so the letter counts of two such words are at an L1
distance of two at most. Words of one length are held in a k-d tree over their
letter counts. Words of the same length and of the next ones search it; a branch
whose box of counts asks for more letters to be added or taken than one edit can
is left out. Of the pairs that remain, those are near whose letters also agree
in order.

A length with many words is cut into cells by the top of such a tree, grown on a
sample. A word is stored in the cell it lies in, and searches all cells that one
edit can lead to, so no task holds all words of a length and no pair is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = (bytes(range(ord(a), ord(a) + 26)).decode() for a in "Aa")
#: Letters stored in one cell: 2 ** 15 words of eight letters.
CELL_LETTERS = 1 << 18
#: Words of each cell in the sample that the cells are cut by.
SAMPLED = 200
#: Words in a leaf, and pairs compared at a time.
LEAF = 64
PAIRS_AT_ONCE = 1 << 22


def letter_runs(text: str | Column, shortest: int = 1) -> Column:
    """The runs of at least ``shortest`` Latin letters in a text, as an array; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-zÀ-ÿ]{%d,}" % shortest), F.lit(0))


def lower_ascii(word: str | Column) -> Column:
    """The word with A-Z in lower case and all other letters as they are."""
    # lower() is much faster than translate(), and the same for words of ASCII letters only.
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def count_words(words: DataFrame, *, word: str = "word", shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word, n`` for each distinct word of at least ``shortest`` letters that occurs ``fewest`` times or more."""
    long = words.where(F.length(word) >= shortest)
    return long.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


class Node(NamedTuple):
    """A leaf with its words, or a cut: left holds counts of letter ``axis`` up to ``cut``, right those above."""

    rows: np.ndarray | None = None
    axis: int = 0
    cut: int = 0
    left: Node | None = None
    right: Node | None = None


def letters_of(words: pa.Array) -> np.ndarray:
    """A row of Latin-1 codes for each word; the words have equal lengths."""
    words = words.to_pylist()
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word.

    Letters whose codes agree in the last five bits are counted together, which
    keeps a to z apart. An edit still changes these counts by one up and one down.
    """
    cells = np.arange(len(letters))[:, None] * 32 + (letters & 31)
    return np.bincount(cells.ravel(), minlength=32 * len(letters)).reshape(-1, 32).astype(np.int32)


def grow(counts: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """A k-d tree that cuts at the median of the letter whose counts vary most."""
    rows = np.arange(len(counts)) if rows is None else rows
    here = counts[rows]
    spread = here.var(axis=0) if len(rows) > leaf else np.zeros(1)
    if not spread.any():
        return Node(rows)
    axis = int(spread.argmax())
    values = here[:, axis]
    cut = int(min(np.partition(values, len(values) // 2)[len(values) // 2], values.max() - 1))
    below = values <= cut
    return Node(None, axis, cut, grow(counts, leaf, rows[below]), grow(counts, leaf, rows[~below]))


def visits(tree: Node, counts: np.ndarray, add: int, take: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each leaf's rows with the searching words whose counts reach its box by adding and taking so many letters."""
    least, most = np.zeros(32, np.int64), np.full(32, np.iinfo(np.int32).max)

    def walk(node: Node, who: np.ndarray, added: np.ndarray, taken: np.ndarray) -> Iterator:
        if not len(who):
            return
        if node.rows is not None:
            yield node.rows, who
            return
        mine, axis, cut = counts[who, node.axis], node.axis, node.cut
        # Only the box's side at the cut moves, so only the letters missing or left over there change.
        before = most[axis]
        more = taken + np.maximum(mine - cut, 0) - np.maximum(mine - before, 0)
        near, most[axis] = more <= take, cut
        yield from walk(node.left, who[near], added[near], more[near])
        most[axis], before = before, least[axis]
        more = added + np.maximum(cut + 1 - mine, 0) - np.maximum(before - mine, 0)
        near, least[axis] = more <= add, cut + 1
        yield from walk(node.right, who[near], more[near], taken[near])
        least[axis] = before

    none = np.zeros(len(counts), np.int64)
    yield from walk(tree, np.arange(len(counts)), none, none)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each word of ``a`` and each of ``b``: whether exactly one edit turns one into the other."""
    if a.shape[1] > b.shape[1]:
        return one_edit(b, a).T
    if a.shape[1] == b.shape[1]:
        differ = np.zeros((len(a), len(b)), np.uint8)
        for x, y in zip(a.T, b.T):
            # Two differences are as good as more.
            differ += (x[:, None] != y) & (differ < 2)
        return differ == 1
    # The longer word has one more letter: up to some place the letters agree, from there on with the next one.
    agree, skipped = np.ones((2, len(a), len(b)), bool)
    for x, y, after in zip(a.T, b.T, b.T[1:]):
        agree = agree & (x[:, None] == y)
        skipped = skipped & (x[:, None] == after) | agree
    return skipped


def near_words(searching: np.ndarray, stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a searching and a stored word that are one edit apart, both given by their letters."""
    longer = stored.shape[1] - searching.shape[1]
    found = [np.zeros((2, 0), np.int64)]
    for rows, who in visits(grow(letter_counts(stored), LEAF), letter_counts(searching), int(longer >= 0), int(longer <= 0)):
        step = max(1, PAIRS_AT_ONCE // len(rows))
        for at in range(0, len(who), step):
            x, y = np.nonzero(one_edit(searching[who[at : at + step]], stored[rows]))
            found.append(np.array([who[at + x], rows[y]]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def _cells(words: DataFrame) -> dict[int, Node]:
    """For each length with more than a cell's letters: the tree that cuts it into cells, and how many it has.

    The driver gets one row for each such length and ``SAMPLED`` words for each cell.
    """
    letters = F.count("*") * F.col("length")
    crowded = words.groupBy("length").agg(F.count("*").alias("words"), letters.alias("letters"))
    crowded = {r["length"]: r for r in crowded.where(F.col("letters") > CELL_LETTERS).collect()}
    if not crowded:
        return {}
    of_length = words.where(F.col("length").isin(list(crowded)))
    part = F.lit(SAMPLED * (1 << 20) / CELL_LETTERS) * F.col("length")
    sampled = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < part
    sample: dict[int, list[str]] = {}
    for word, length in of_length.where(sampled).select("word", "length").collect():
        sample.setdefault(length, []).append(word)
    return {n: grow(letter_counts(letters_of(pa.array(sorted(some)))), SAMPLED) for n, some in sample.items()}


def _place(words: DataFrame, cells: dict[int, Node], edits: list[tuple[int, int]]) -> DataFrame:
    """``word, n, length, cell``: a row for each cell that a word reaches by adding and taking so many letters."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length, (add, take) in itertools.product(np.unique(lengths), edits):
                some = batch.filter(pa.array(lengths == length))
                target = int(length) + add - take
                reached = [(np.zeros(1, np.int64), np.arange(some.num_rows))]
                if target in cells:
                    reached = visits(cells[target], letter_counts(letters_of(some.column("word"))), add, take)
                for sampled, who in reached:
                    # A cell is known by the first sampled word in it.
                    place = [pa.array(np.full(len(who), x, np.int32)) for x in (target, sampled[0])]
                    columns = [some.column(c).take(pa.array(who)) for c in ("word", "n")]
                    yield pa.RecordBatch.from_arrays([*columns, *place], ["word", "n", "length", "cell"])

    # A cell takes long for its few bytes, so Spark isn't left to merge partitions by size.
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = words.mapInArrow(place, "word string, n bigint, length int, cell int")
    return placed.repartition(partitions, "length", "cell")


def _search(searching: pa.Table, stored: pa.Table) -> pa.Table:
    """For each searching word with near words here: their number, and the most frequent of them."""
    parts = []
    # The most frequent stored word comes first; of equally frequent ones the smallest.
    stored = stored.sort_by([("n", "descending"), ("word", "ascending")])
    if stored.num_rows:
        letters = letters_of(stored.column("word"))
        lengths = pc.utf8_length(searching.column("word")).to_numpy()
        for length in np.unique(lengths):
            words = searching.take(pa.array(np.flatnonzero(lengths == length)))
            a, b = near_words(letters_of(words.column("word")), letters)
            best = np.full(len(words), len(stored))
            np.minimum.at(best, a, b)
            near = np.bincount(a, minlength=len(words))
            who = np.flatnonzero(near)
            best = stored.take(pa.array(best[who]))
            columns = [words.column("word").take(pa.array(who)), pa.array(near[who]), best.column("n"), best.column("word")]
            parts.append(pa.table(columns, ["word", "near", "form_n", "form"]))
    schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])
    return pa.concat_tables([schema.empty_table(), *(p.cast(schema) for p in parts)])


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows of ``word, form``: where following forms ends.

    Each round doubles the steps that are known. A form is several times as
    frequent as its word, so chains are short and there are few rounds.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        further = further.checkpoint()
        links = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, *, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (``word, n``: distinct words and their counts).

    Words are near if they differ by exactly one inserted, deleted or replaced
    letter. ``n_near`` counts a word's near words. ``form`` is the most frequent of
    them (of equally frequent ones the smallest), if it is ``ratio`` times as
    frequent as the word or more; ``form_n`` is its count. ``root`` is where
    following forms from the word ends: the word itself if it has no form. Words
    may hold letters up to U+00FF; null and empty words are dropped, and columns
    other than the two are ignored. No words give no rows.
    """
    words = words.select("word", F.col("n").cast("long").alias("n")).where("word != ''")
    words = words.withColumn("length", F.length("word")).checkpoint()
    cells = _cells(words)
    stored = _place(words, cells, [(0, 0)])
    searching = _place(words, cells, [(1, 0), (1, 1), (0, 1)])
    found = (
        searching.groupBy("length", "cell")
        .cogroup(stored.groupBy("length", "cell"))
        .applyInArrow(_search, "word string, near bigint, form_n bigint, form string")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
        .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")
    )
    often = F.col("form_n") >= ratio * F.col("n")
    formed = words.join(found, "word", "left").select(
        "word",
        F.when(often, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("form_n")).alias("form_n"),
    )
    formed = formed.checkpoint()
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
